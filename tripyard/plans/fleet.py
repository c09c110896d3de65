"""How many bikes are on the road at once."""

from pyspark.sql import DataFrame, Window, functions as F


def bikes_in_use_peak(trips: DataFrame) -> DataFrame:
    """(use_date, rideable_type, peak_bikes, peak_at): the most bikes of a type out at the same moment of each date.

    Every trip of valid duration is cut at midnight, so dates are counted apart from one another. Bikes that leave and return at the
    same moment cancel out.
    """
    valid = trips.where("trip_duration_min IS NOT NULL")
    days = valid.select("rideable_type", "started_at", "ended_at", F.explode(
        F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("use_date"))
    midnight = F.col("use_date").cast("timestamp_ntz")
    tomorrow = F.date_add("use_date", 1).cast("timestamp_ntz")
    moves = (days.where(F.col("ended_at") > midnight).select("use_date", "rideable_type", F.inline(F.array(
        F.struct(F.greatest("started_at", midnight).alias("at"), F.lit(1).alias("bikes")),
        F.struct(F.when(F.col("ended_at") < tomorrow, F.col("ended_at")).alias("at"), F.lit(-1).alias("bikes")))))
             .where("at IS NOT NULL").groupBy("use_date", "rideable_type", "at").agg(F.sum("bikes").alias("bikes")))
    so_far = Window.partitionBy("use_date", "rideable_type").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moves.withColumn("out", F.sum("bikes").over(so_far)).groupBy("use_date", "rideable_type")
            .agg(F.min(F.struct(-F.col("out"), "at")).alias("peak"), F.max("out").alias("peak_bikes"))
            .select("use_date", "rideable_type", "peak_bikes", F.col("peak.at").alias("peak_at")))
