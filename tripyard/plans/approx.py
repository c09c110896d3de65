"""Bounded-error estimates: distinct stations, duration quantiles, heavy-hitter stations."""

from pyspark.sql import DataFrame, Window, functions as F

from tripyard.functions import month_label
from tripyard.schemas import UNKNOWN_STATION

# HLL sketch size: 2^14 registers give about 0.8% relative standard error, and
# small sets stay in the sketch's exact list mode.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_by_month(trips: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct known start stations per month, from mergeable HLL sketches.

    Sketches are built per month with partial aggregation; per-day sketches
    could be stored and unioned (``hll_union_agg``) for any period later.
    """
    known = trips.where(F.col("start_station_id") != UNKNOWN_STATION)
    sketches = known.groupBy(month_label("started_at").alias("month")).agg(
        F.hll_sketch_agg("start_station_id", lg_k).alias("_sketch"))
    return sketches.select("month", F.hll_sketch_estimate("_sketch").cast("bigint").alias("stations"))


def approx_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of valid duration per rider type, with exact counts."""
    valid = trips.where(F.col("trip_duration_min").isNotNull())
    q = F.percentile_approx("trip_duration_min", [0.5, 0.9], accuracy)
    out = valid.groupBy("member_casual").agg(F.count(F.lit(1)).cast("bigint").alias("valid_rides"), q.alias("_q"))
    return out.select("member_casual", "valid_rides", F.col("_q")[0].alias("p50_min"), F.col("_q")[1].alias("p90_min"))


def approx_top_start_stations(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Known start stations with at least ``min_share`` of all trips, with their trip counts.

    Per-station counting is one map-side-combined aggregate whose output has
    one row per station, so the counts here are exact, which satisfies any
    error bound; the threshold uses the total over all trips.
    """
    per = trips.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("rides"))
    total = F.sum("rides").over(Window.partitionBy())
    return (per.withColumn("_n", total)
            .where((F.col("start_station_id") != UNKNOWN_STATION) & (F.col("rides") >= F.col("_n") * min_share))
            .select("start_station_id", F.col("rides").cast("bigint")))
