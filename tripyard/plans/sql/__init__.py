"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

``<name>.sql`` is the final SELECT of a job; ``cleaned_trips.sql`` holds the
shared cleaning steps as named CTEs. Tables are read as views named after them.
"""

import re
from importlib import resources

from tripyard.functions.station_ids import normalize_station_id_sql

_SHARED = "cleaned_trips"
_NORM = re.compile(r"\{\{norm:([A-Za-z_][A-Za-z0-9_.]*)\}\}")


def _read(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    # {{norm:expr}} stands for one station ID normalization pass over expr.
    return _NORM.sub(lambda m: normalize_station_id_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != _SHARED)


def statement(name: str) -> str:
    """Full SQL for job ``name``: the shared CTEs followed by its SELECT."""
    body = _read(name)
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return _read(_SHARED).rstrip().rstrip(";") + "\n" + body
