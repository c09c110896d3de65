"""Dashboard measures over any run of days, answered from stored daily results instead of trips.

Each day keeps counts, sums and two sketches: one of its start stations, one of its
durations. These add up over days, so a month or a trailing window is a merge of a few small
rows. When files arrive, change or go, only the days they touch are counted again.
"""

from pyspark.sql import DataFrame, functions as F

from tripyard.functions import epoch_seconds, normalize_station_id, TRIP_MINUTES_MAX, TRIP_MINUTES_MIN
from tripyard.operators import materialize, sized_broadcast
from tripyard.sources.snapshots import SnapshotWarehouse

DAYS = ("day date, rides bigint, member_rides bigint, timed_rides bigint, seconds bigint, stations binary, "
        "durations binary")
FILES = "source_file string, modified_at timestamp_ntz, days array<date>"
STATION_BITS = 14  # 0.8% standard error; exact to well over 100 stations
RANKS_KEPT = 1600  # keeps the rank of a median within 0.2%


def day_results(trips: DataFrame) -> DataFrame:
    """One mergeable row per start date. Trips without a start time belong to no day."""
    seconds = epoch_seconds("ended_at") - epoch_seconds("started_at")
    valid = F.when(seconds.between(60 * TRIP_MINUTES_MIN, 60 * TRIP_MINUTES_MAX), seconds)
    return (trips.where("started_at IS NOT NULL")
            .select(F.to_date("started_at").alias("day"), "member_casual", valid.alias("seconds"),
                    normalize_station_id("start_station_id").alias("station"))
            .groupBy("day").agg(
                F.count("*").alias("rides"), F.count_if(F.col("member_casual") == "member").alias("member_rides"),
                F.count("seconds").alias("timed_rides"), F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds"),
                F.hll_sketch_agg("station", STATION_BITS).alias("stations"),
                F.kll_sketch_agg_bigint("seconds", RANKS_KEPT).alias("durations")))


def window_measures(days: DataFrame, length: int = 28) -> DataFrame:
    """The measures of each stored day together with the ``length - 1`` days before it."""
    ends = days.select(F.col("day").alias("as_of_date"))
    reach = days.withColumn("as_of_date", F.explode(F.sequence("day", F.date_add("day", length - 1))))
    merged = reach.join(ends, "as_of_date", "left_semi").groupBy("as_of_date").agg(
        *(F.sum(c).alias(c) for c in ("rides", "member_rides", "timed_rides", "seconds")),
        F.hll_union_agg("stations").alias("stations"), F.kll_merge_agg_bigint("durations").alias("durations"))
    timed = F.col("timed_rides") > 0
    return merged.select(
        "as_of_date", "rides", F.when(timed, F.col("seconds") / 60.0 / F.col("timed_rides")).alias("avg_duration_min"),
        (F.col("member_rides") / F.col("rides")).alias("member_share"), F.hll_sketch_estimate("stations").alias("stations"),
        F.when(timed, F.kll_sketch_get_quantile_bigint("durations", F.lit(0.5)) / 60.0).alias("median_duration_min"))


class DailyMeasures:
    """Stored daily results in a warehouse folder, by month."""

    def __init__(self, warehouse: SnapshotWarehouse):
        self.warehouse = warehouse

    def _table(self, name: str, schema: str, parts: set[str] | None = None) -> DataFrame:
        paths = self.warehouse.current().paths.get(name, {})
        fields = self.warehouse.spark.createDataFrame([], schema).schema
        return self.warehouse.read([p for part, p in paths.items() if parts is None or part in parts], fields)

    def days(self) -> DataFrame:
        return self._table("days", DAYS)

    def refresh(self, trips: DataFrame, files: DataFrame) -> list:
        """Bring the stored days in line with the files (source_file, modified_at) and their trips.

        Returns the days that were counted again: those of new, changed and removed files.
        """
        stored = self._table("files", FILES)
        now, key = files.select("source_file", "modified_at"), ["source_file", "modified_at"]
        fresh = sized_broadcast(materialize(now.join(stored, key, "left_anti")).select("source_file"))
        new = (trips.join(fresh, "source_file", "left_semi").groupBy("source_file")
               .agg(F.collect_set(F.to_date("started_at")).alias("days")))
        listed = materialize(stored.join(now, key, "left_semi").unionByName(
            now.join(fresh, "source_file", "left_semi").join(new, "source_file", "left")))
        touched = [r.day for r in stored.join(now, key, "left_anti").unionByName(listed.join(fresh, "source_file", "left_semi"))
                   .select(F.explode("days").alias("day")).distinct().orderBy("day").collect()]  # one row per day
        paths = self.warehouse.current().paths
        month = F.date_format("day", "yyyy-MM")
        months = {f"{day:%Y-%m}" for day in touched}
        parts = {part: path for part, path in paths.get("days", {}).items() if part not in months}
        if touched:
            spark = self.warehouse.spark
            again = sized_broadcast(spark.createDataFrame([(d,) for d in touched], "day date"))
            counted = day_results(trips.withColumn("day", F.to_date("started_at"))
                                  .where(F.col("day").between(touched[0], touched[-1])).join(again, "day", "left_semi"))
            same = self._table("days", DAYS, months).join(again, "day", "left_anti")
            rows = materialize(counted.select(*same.columns).unionByName(same).withColumn("month", month))
            parts |= self.warehouse.write(rows, "days", "month") if not rows.isEmpty() else {}
        self.warehouse.commit(None, {"files": self.warehouse.write(listed, "files"), "days": parts})
        return touched
