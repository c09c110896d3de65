"""Hourly departures per station for the coming week, for planning bike rebalancing.

A seasonal profile: for every known start station and hour of the week, the
mean number of departures in that slot over the weeks observed (slots without
trips count as zero). The forecast repeats the profile over the seven days
after the last observed trip. Training is one aggregate over the trip fact;
the output has one row per station and hour of the horizon.
"""

from pyspark.sql import DataFrame, functions as F

from tripyard.functions.calendar import hour_start
from tripyard.schemas import UNKNOWN_STATION

HORIZON_HOURS = 7 * 24


def _slot(ts):
    return ((F.weekday(ts) * 24) + F.hour(ts)).cast("int")


def departure_profile(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean departures per (station, hour of week), and the one-row observed span."""
    trips = fact.where((F.col("start_station_id") != UNKNOWN_STATION) & F.col("started_at").isNotNull())
    span = trips.agg(F.min(F.to_date("started_at")).alias("first_day"), F.max(F.to_date("started_at")).alias("last_day"))
    weeks = span.select("first_day", "last_day",
                        F.greatest(F.lit(1.0), (F.datediff("last_day", "first_day") + 1) / F.lit(7.0)).alias("weeks"))
    counts = trips.groupBy("start_station_id", _slot(F.col("started_at")).alias("slot")).agg(
        F.count(F.lit(1)).alias("departures"))
    return counts, weeks


def station_demand_forecast(fact: DataFrame) -> DataFrame:
    """``start_station_id, hour_start, expected_departures`` for the week after the last trip.

    The observed span is one row of two dates, read as literals; each station
    row then expands to its 168 horizon hours, so no join multiplies rows.
    """
    counts, weeks = departure_profile(fact)
    span = weeks.first()
    if span is None or span.last_day is None:
        return fact.sparkSession.createDataFrame(
            [], "start_station_id string, hour_start timestamp_ntz, expected_departures double")
    first_hour = F.lit(f"{span.last_day.isoformat()} 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1))
    stations = counts.select("start_station_id").distinct()
    grid = stations.select("start_station_id", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS - 1))).alias("h"))
    grid = grid.select("start_station_id", (first_hour + F.make_dt_interval(F.lit(0), F.col("h"))).alias("hour_start"))
    grid = grid.withColumn("slot", _slot(F.col("hour_start")))
    out = grid.join(counts, ["start_station_id", "slot"], "left")
    return out.select("start_station_id", "hour_start",
                      (F.coalesce(F.col("departures"), F.lit(0)) / F.lit(float(span.weeks))).alias("expected_departures"))


def forecast_backtest(fact: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Mean absolute error of the profile forecast over the last ``holdout_days`` days.

    The profile is learned from trips before the held-out days and compared, per
    station and hour, with the departures actually seen then (hours without
    trips count as zero). One row: ``station_hours``, ``mae`` and the mean actual
    departures per station-hour for scale.
    """
    trips = fact.where((F.col("start_station_id") != UNKNOWN_STATION) & F.col("started_at").isNotNull())
    last_day = trips.agg(F.max(F.to_date("started_at")).alias("d")).first().d
    if last_day is None:
        return fact.sparkSession.createDataFrame([], "station_hours bigint, mae double, mean_actual double")
    cut = F.lit(last_day.isoformat()).cast("date") - F.lit(holdout_days - 1)
    train = trips.where(F.to_date("started_at") < cut)
    test = trips.where(F.to_date("started_at") >= cut)
    counts, weeks = departure_profile(train)
    span = weeks.first()
    hours = holdout_days * 24
    start = F.lit(f"{last_day.isoformat()} 00:00:00").cast("timestamp_ntz") - F.make_dt_interval(F.lit(holdout_days - 1))
    grid = (counts.select("start_station_id").distinct()
            .select("start_station_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h"))
            .select("start_station_id", (start + F.make_dt_interval(F.lit(0), F.col("h"))).alias("hour_start")))
    grid = grid.withColumn("slot", _slot(F.col("hour_start")))
    predicted = grid.join(counts, ["start_station_id", "slot"], "left").select(
        "start_station_id", "hour_start",
        (F.coalesce(F.col("departures"), F.lit(0)) / F.lit(float(span.weeks))).alias("predicted"))
    actual = test.groupBy("start_station_id", hour_start("started_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("actual"))
    both = predicted.join(actual, ["start_station_id", "hour_start"], "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0)))
    return both.agg(F.count(F.lit(1)).cast("bigint").alias("station_hours"),
                    F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
                    F.avg("actual").alias("mean_actual"))
