"""SQL statements (DuckDB dialect) for the jobs they describe, keyed by job name."""

from tripyard.plans.sql import available, statement


def oracle_queries() -> dict[str, str]:
    return {name: statement(name) for name in available()}
