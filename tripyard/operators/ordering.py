"""Order-aware deduplication.

Rows carry an explicit, deterministic order key (for delivered trips: the file
path, then the line number), so "first" and "last" never depend on how Spark
split or shuffled the input. Both operators are aggregates, so Spark combines
partial results on the map side before the shuffle and a hot key costs no more
than a cold one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def order_key(*cols: str) -> Column:
    """A struct of the given columns; structs compare field by field."""
    return F.struct(*[F.col(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                  order_alias: str | None = None) -> DataFrame:
    """Keep the whole first row (smallest ``order``) per ``keys``.

    Null keys form one group, as in pandas ``drop_duplicates``. Unlike
    ``dropDuplicates``, the survivor is defined. When ``order_alias`` is given,
    the winning order value is kept under that name.
    """
    keys = list(keys)
    payload_cols = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in payload_cols])
    aggs = [F.min_by(payload, order).alias("_first")]
    if order_alias:
        aggs.append(F.min(order).alias(order_alias))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in payload_cols]
    if order_alias:
        cols.append(F.col(order_alias))
    return out.select(*cols)


def last_value_per_key(df: DataFrame, keys: Sequence[str], value: str,
                       order: Column, alias: str | None = None) -> DataFrame:
    """One row per ``keys`` with the ``value`` of the last row (largest ``order``).

    This is a dictionary built by inserting rows in order: a later entry
    overwrites an earlier one with the same key.
    """
    return df.groupBy(*keys).agg(F.max_by(F.col(value), order).alias(alias or value))
