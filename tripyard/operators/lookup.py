"""Lookup tables: materialize small derived tables and broadcast them only behind a size check."""

import logging
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession, functions as F

log = logging.getLogger(__name__)

# Largest lookup, in rows, sent whole to every executor. Beyond it a lookup join
# falls back to a shuffle join, which adaptive execution may still turn into a
# broadcast once it has measured both sides.
BROADCAST_ROW_LIMIT = 500_000


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A cluster names a shared folder there. Only a local session without one gets
    a fresh folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tripyard-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small derived tables (dimensions, lookups) that feed several joins:
    they are computed once, survive executor loss, and have a known size.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows`` is a known upper bound on the row count (for example the size of
    the materialized table a lookup was aggregated from); without it the rows
    are counted, which is cheap for a materialized table. The fallback keeps the
    join correct for any size; only the strategy changes.
    """
    n = df.count() if rows is None else rows
    if n <= max_rows:
        return F.broadcast(df)
    log.info("lookup of %d rows exceeds %d; using a shuffle join", n, max_rows)
    return df


class SmallTable:
    """A materialized table together with its row count."""

    def __init__(self, df: DataFrame):
        self.df = materialize(df)
        self.rows = self.df.count()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for job outputs under the checkpoint folder."""
    base = checkpoint_folder(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
