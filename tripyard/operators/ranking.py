"""Ranks over aggregated values.

Ranking every row of a table with a window that has no partition moves the
whole table into one task. These operators rank the *distinct values* instead
and join the rank back: for counts, the number of distinct values is at most
``sqrt(2 * total)`` (distinct counts summing to the total), so the single-task
step stays small however large the table grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def _join_back(df: DataFrame, ranked: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join ``ranked`` (keyed by ``cols``, nulls equal) back onto ``df``."""
    renamed = ranked.select(*[F.col(c).alias(f"_rk_{c}") for c in cols],
                            *[F.col(c) for c in ranked.columns if c not in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left").drop(*[f"_rk_{c}" for c in cols])


def dense_rank_by(df: DataFrame, value: str, alias: str, descending: bool = True,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``alias``: the dense rank of ``value`` within ``partition_by``."""
    parts = list(partition_by)
    values = df.select(*parts, value).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*parts).orderBy(order) if parts else Window.orderBy(order)
    ranked = values.withColumn(alias, F.dense_rank().over(w).cast("int"))
    return _join_back(df, ranked, parts + [value])


def rank_by(df: DataFrame, value: str, alias: str, descending: bool = True,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``alias``: 1 plus the number of rows in the partition with a larger (smaller) ``value``."""
    parts = list(partition_by)
    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    base = Window.partitionBy(*parts) if parts else Window.partitionBy()
    w = base.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn(alias, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return _join_back(df, ranked, parts + [value])


def top_ranked(df: DataFrame, value: str, alias: str, k: int, descending: bool = True,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose standard rank (ties share a rank, gaps follow) is at most ``k``.

    Planned as a window with a rank filter, which Spark turns into a per-partition
    top-k before the shuffle, so only about ``k`` rows per group move.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    parts = list(partition_by)
    w = Window.partitionBy(*parts).orderBy(order) if parts else Window.orderBy(order)
    return df.withColumn(alias, F.rank().over(w).cast("int")).where(F.col(alias) <= k)
