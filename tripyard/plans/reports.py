"""Ridership reports over enriched trips and the trip fact.

Each report is one or two aggregates, planned with map-side partial
aggregation, followed at most by a window over the small aggregated result.
Sums and means use whole seconds (``trip_duration_sec``) so results are exact.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripyard.functions import month_label, safe_ratio
from tripyard.operators import sized_broadcast, top_ranked
from tripyard.plans.measures import avg_minutes
from tripyard.schemas import UNKNOWN_STATION


def _minutes(secs: str = "trip_duration_sec") -> Column:
    return F.sum(secs).cast("double") / F.lit(60.0)


def _rides() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("rides")


def rides_by_rider_type(trips: DataFrame) -> DataFrame:
    """Trips per rider type, null as its own group."""
    return trips.groupBy("member_casual").agg(_rides())


def duration_by_rider_type(trips: DataFrame) -> DataFrame:
    """Trips and mean valid duration per rider type, and casual's mean over member's, minus 1."""
    per = trips.groupBy("member_casual").agg(_rides(), avg_minutes().alias("avg_duration_min"))
    every = Window.partitionBy()
    casual = F.max(F.when(F.col("member_casual") == "casual", F.col("avg_duration_min"))).over(every)
    member = F.max(F.when(F.col("member_casual") == "member", F.col("avg_duration_min"))).over(every)
    gap = F.when(member != 0, casual / member - F.lit(1.0))
    return per.withColumn("casual_vs_member", gap)


def weekday_duration_gap(trips: DataFrame) -> DataFrame:
    """Per weekday: casual and member mean durations, their gap, and the day(s) of the largest gap."""
    def mean_for(label):
        secs = F.when(F.col("member_casual") == label, F.col("trip_duration_sec"))
        return F.sum(secs).cast("double") / F.count(secs) / F.lit(60.0)
    per = trips.groupBy("weekday_num", "weekday").agg(
        mean_for("casual").alias("casual_avg_min"), mean_for("member").alias("member_avg_min"))
    per = per.withColumn("gap_min", F.col("casual_avg_min") - F.col("member_avg_min"))
    top = F.max("gap_min").over(Window.partitionBy())
    return per.withColumn("is_peak", F.coalesce(F.col("gap_min") == top, F.lit(False)))


def weekday_minutes_share(trips: DataFrame) -> DataFrame:
    """Each rider type's share of a weekday's valid trip minutes."""
    per = trips.groupBy("weekday_num", "weekday", "member_casual").agg(
        F.coalesce(F.sum("trip_duration_sec"), F.lit(0)).alias("_secs"))
    day = F.sum("_secs").over(Window.partitionBy("weekday_num", "weekday"))
    return per.select("weekday_num", "weekday", "member_casual",
                      (F.col("_secs").cast("double") / F.lit(60.0)).alias("minutes"),
                      safe_ratio(F.col("_secs"), day).alias("share"))


def rides_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per start hour."""
    return trips.groupBy("start_hour").agg(_rides())


def rides_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips and mean valid duration per weekday (Monday 1 to Sunday 7)."""
    return trips.groupBy("weekday_num", "weekday").agg(_rides(), avg_minutes().alias("avg_duration_min"))


def hour_weekday_heatmap(trips: DataFrame) -> DataFrame:
    """Trips per weekday, start hour and rider type."""
    return trips.groupBy("weekday_num", "weekday", "start_hour", "member_casual").agg(_rides())


def monthly_ride_trend(trips: DataFrame) -> DataFrame:
    """Trips and mean valid duration per calendar month and rider type."""
    return (trips.groupBy(month_label("started_at").alias("month"), "member_casual")
            .agg(_rides(), avg_minutes().alias("avg_duration_min")))


def daily_ride_counts(trips: DataFrame) -> DataFrame:
    """Trips and valid trip minutes (0 when none) per day and rider type."""
    return (trips.groupBy(F.to_date("started_at").alias("ride_date"), "member_casual")
            .agg(_rides(), F.coalesce(_minutes(), F.lit(0.0)).alias("minutes")))


# Percentiles reported by duration_percentiles, as exact fractions (numerator, denominator).
PERCENTILES = {"p50_min": (50, 100), "p90_min": (90, 100), "p99_min": (99, 100)}


def duration_percentiles(trips: DataFrame, percentiles=None) -> DataFrame:
    """Exact percentiles of valid duration per rider type.

    The percentile q is the smallest duration v with at least q * n durations <= v.
    Durations are whole seconds in [60, 86400], so each rider type has at most
    86,341 distinct values whatever the data volume: the values are counted
    with one partial aggregate, and the cumulative counts run over distinct
    values only. The comparison uses integers, so it is exact.
    """
    percentiles = percentiles or PERCENTILES
    valid = trips.where(F.col("trip_duration_sec").isNotNull())
    counts = valid.groupBy("member_casual", "trip_duration_sec").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy("member_casual")
    w_cum = w_all.orderBy("trip_duration_sec").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("member_casual", "trip_duration_sec",
                        F.sum("_n").over(w_cum).alias("_cum"), F.sum("_n").over(w_all).alias("_total"))
    aggs = [F.max("_total").cast("bigint").alias("valid_rides")]
    for name, (num, den) in percentiles.items():
        hit = F.when(F.col("_cum") * den >= F.col("_total") * num, F.col("trip_duration_sec"))
        aggs.append((F.min(hit).cast("double") / F.lit(60.0)).alias(name))
    return cum.groupBy("member_casual").agg(*aggs)


# Duration bands in minutes: (label, lower bound inclusive, upper bound exclusive).
DURATION_BANDS = [
    ("1-5", 1, 5), ("5-10", 5, 10), ("10-20", 10, 20), ("20-30", 20, 30),
    ("30-60", 30, 60), ("60-120", 60, 120), ("120-1440", 120, 1441),
]


def duration_band(minutes: Column) -> Column:
    """Band label of a valid duration; ``invalid`` for null."""
    out = F.when(minutes.isNull(), F.lit("invalid"))
    for label, lo, hi in DURATION_BANDS:
        out = out.when((minutes >= lo) & (minutes < hi), F.lit(label))
    return out


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per rider type and duration band, invalid durations counted apart."""
    return trips.groupBy("member_casual", duration_band(F.col("trip_duration_min")).alias("band")).agg(_rides())


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per rider type: trips, trips ending where they started (known station), and their share."""
    is_round = (F.col("start_station_id") == F.col("end_station_id")) & (F.col("start_station_id") != UNKNOWN_STATION)
    per = trips.groupBy("member_casual").agg(_rides(), F.count_if(is_round).cast("bigint").alias("round_trips"))
    return per.withColumn("share", safe_ratio("round_trips", "rides"))


def _known_start(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("start_station_id") != UNKNOWN_STATION)


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean valid duration per (start, end) station pair, unknown stations left out."""
    known = trips.where((F.col("start_station_id") != UNKNOWN_STATION) & (F.col("end_station_id") != UNKNOWN_STATION))
    return known.groupBy("start_station_id", "end_station_id").agg(_rides(), avg_minutes().alias("avg_duration_min"))


def top_routes(routes: DataFrame, stations: DataFrame, k: int = 10, station_rows: int | None = None) -> DataFrame:
    """Routes ranked at most ``k`` by rides (ties kept), with station names.

    The rank filter becomes a per-partition top-k before routes are gathered.
    """
    top = top_ranked(routes, "rides", "rank", k)
    names = sized_broadcast(stations.select("station_id", "station_name"), rows=station_rows)
    s = names.select(F.col("station_id").alias("_s"), F.col("station_name").alias("start_station_name"))
    e = names.select(F.col("station_id").alias("_e"), F.col("station_name").alias("end_station_name"))
    return (top.join(s, top["start_station_id"] == s["_s"], "left")
            .join(e, top["end_station_id"] == e["_e"], "left")
            .select("start_station_id", "end_station_id", "start_station_name", "end_station_name",
                    "rides", "rank"))


def station_daily_net_flow(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and wall-clock date.

    Each trip contributes a departure row and an arrival row; one aggregate
    (no join) adds them up per station and day.
    """
    events = fact.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("flow_date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("flow_date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where((F.col("station_id") != UNKNOWN_STATION) & F.col("flow_date").isNotNull())
    per = events.groupBy("station_id", "flow_date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return per.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_stock_needs(fact: DataFrame) -> DataFrame:
    """Bikes and free docks that a station needs at midnight to get through the day without running empty or full.

    A station's balance starts at 0 each day, falls with every bike taken and
    rises with every bike brought; what happens at the same moment counts
    together. ``emptiest_at`` is when the balance is first at its lowest, null if
    it never falls below 0. The window holds one station's movements of one day.
    """
    moves = fact.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("moment"), F.lit(-1).alias("bikes")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("moment"), F.lit(1).alias("bikes")),
    ))).where((F.col("station_id") != UNKNOWN_STATION) & F.col("moment").isNotNull())
    moves = moves.withColumn("flow_date", F.to_date("moment"))
    so_far = Window.partitionBy("station_id", "flow_date").orderBy("moment")
    lowest = F.min("balance")
    return (moves.withColumn("balance", F.sum("bikes").over(so_far)).groupBy("station_id", "flow_date").agg(
        F.greatest(-lowest, F.lit(0)).cast("bigint").alias("bikes_needed"),
        F.greatest(F.max("balance"), F.lit(0)).cast("bigint").alias("docks_needed"),
        F.when(lowest < 0, F.min_by("moment", F.struct("balance", "moment"))).alias("emptiest_at")))


def rebalancing_hotspots(flows: DataFrame, k: int = 5) -> DataFrame:
    """Per day, stations ranked at most ``k`` by absolute net flow (net not 0), ties kept."""
    ranked = top_ranked(flows.withColumn("_abs", F.abs("net")), "_abs", "rank", k, partition_by=["flow_date"])
    return ranked.where(F.col("net") != 0).select("flow_date", "station_id", "net", "rank")


def bike_type_mix_by_station(trips: DataFrame) -> DataFrame:
    """Trips per bike type at each known start station, and the type's share there."""
    per = _known_start(trips).groupBy("start_station_id", "rideable_type").agg(_rides())
    total = F.sum("rides").over(Window.partitionBy("start_station_id"))
    return per.withColumn("share", F.col("rides") / total)


def casual_share_by_station(trips: DataFrame) -> DataFrame:
    """Trips and casual riders' share per known start station."""
    per = _known_start(trips).groupBy("start_station_id").agg(
        _rides(), F.count_if(F.col("member_casual") == "casual").cast("bigint").alias("casual_rides"))
    return per.withColumn("casual_share", F.col("casual_rides") / F.col("rides"))


def peak_hour_by_station(trips: DataFrame) -> DataFrame:
    """Per known start station: trips, the start hour with most departures (smallest on ties), its count."""
    per_hour = _known_start(trips).groupBy("start_station_id", "start_hour").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("start_hour").alias("hour")))
    out = per_hour.groupBy("start_station_id").agg(F.sum("_n").cast("bigint").alias("rides"), best.alias("_b"))
    return out.select("start_station_id", "rides", F.col("_b.hour").cast("int").alias("peak_hour"),
                      (-F.col("_b.neg")).cast("bigint").alias("peak_rides"))


def idle_stations(stations: DataFrame, fact: DataFrame) -> DataFrame:
    """Stations at which no trip started or ended (IDs compare exactly)."""
    used = fact.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id")).distinct()
    return stations.join(used, "station_id", "left_anti")


def station_count(stations: DataFrame) -> DataFrame:
    """Distinct station IDs and distinct station names in the dimension."""
    return stations.agg(F.count_distinct("station_id").cast("bigint").alias("station_ids"),
                        F.count_distinct("station_name").cast("bigint").alias("station_names"))
