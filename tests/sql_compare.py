"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

import decimal
import math

import duckdb

from tripyard.sources.tables import TABLE_NAMES


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql: str) -> None:
    """Same column names, same rows (order ignored, floats compared exactly)."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rows_of(rel.fetchall())
    assert df.columns == duck_cols
    spark_rows = rows_of(df.collect())
    if spark_rows != duck_rows:
        only_spark = [r for r in spark_rows if r not in set(duck_rows)][:5]
        only_duck = [r for r in duck_rows if r not in set(spark_rows)][:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck_rows)} rows; "
                             f"only in Spark: {only_spark}; only in SQL: {only_duck}")
