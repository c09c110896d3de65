"""Station names over time, and names that look like misspellings of each other."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripyard.functions import normalize_station_id
from tripyard.functions.station_ids import WHITE_SPACE_CLASS
from tripyard.operators import SmallTable, materialize, sized_broadcast
from tripyard.schemas import UNKNOWN_STATION


def names_by_day(kept: DataFrame) -> DataFrame:
    """(station_id, day, station_name): the name most trip ends gave a station that day, of equals the smallest."""
    name = F.regexp_replace("name", f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    ends = kept.select(F.to_date("started_at").alias("day"), F.inline(F.array(*(
        F.struct(F.col(f"{side}_station_id").alias("id"), F.col(f"{side}_station_name").alias("name"))
        for side in ("start", "end")))))
    return (ends.select(normalize_station_id("id", passes=2).alias("station_id"), "day", name.alias("station_name"))
            .where((F.col("station_id") != UNKNOWN_STATION) & F.col("day").isNotNull() & (F.col("station_name") != ""))
            .groupBy("station_id", "day", "station_name").agg(F.count("*").alias("ends"))
            .groupBy("station_id", "day").agg(F.min(F.struct(-F.col("ends"), "station_name"))["station_name"].alias("station_name")))


def name_periods(by_day: DataFrame) -> DataFrame:
    """(station_id, station_name, valid_from, valid_to): one row per station and name it kept for a while.

    A day without a name belongs to the period before it. The first period has no start and the last no end.
    """
    days = Window.partitionBy("station_id").orderBy("day")
    before = F.lag("station_name").over(days)
    changes = by_day.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("station_name")))
    return changes.select("station_id", "station_name", F.when(F.col("before").isNotNull(), F.col("day")).alias("valid_from"),
                          F.date_sub(F.lead("day").over(days), 1).alias("valid_to"))


def with_names_of_the_day(fact: DataFrame, periods: DataFrame, period_rows: int | None = None) -> DataFrame:
    """Trips with the names that their stations had on the day they started."""
    lookup, out = sized_broadcast(periods, rows=period_rows), fact.withColumn("_day", F.to_date("started_at"))
    for side in ("start", "end"):
        named = lookup.select(*(F.col(c).alias(f"_{side}_{c}") for c in periods.columns))
        first, last = F.col(f"_{side}_valid_from"), F.col(f"_{side}_valid_to")
        own = F.when(F.col("_day").isNotNull(), F.col(f"{side}_station_id"))
        out = out.join(named, (own == F.col(f"_{side}_station_id")) & (first.isNull() | (F.col("_day") >= first))
                       & (last.isNull() | (F.col("_day") <= last)), "left")
    return out.select("ride_id", "started_at", "start_station_id", F.col("_start_station_name").alias("start_station_name"),
                      "end_station_id", F.col("_end_station_name").alias("end_station_name"))


def _pieces(length: Column, most: int) -> list[tuple[Column, Column]]:
    """(start, length) of the ``most + 1`` pieces, as equal as can be, of a name of some length."""
    starts = [F.floor(length * k / (most + 1)).cast("int") for k in range(most + 2)]
    return [(a, b - a) for a, b in zip(starts, starts[1:])]


def similar_names(history: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of names that at most ``most`` edits turn into each other and whose digits are the same.

    ``most`` edits leave one of ``most + 1`` pieces of a name untouched and move it by ``most`` places at
    most. So each name is entered under its pieces, and looks for others under all places where
    theirs could lie; only names that meet are compared.
    """
    names = materialize(history.groupBy("station_name").agg(F.sum("endpoints").alias("endpoints"))).select(
        "station_name", "endpoints", F.length("station_name").alias("length"),
        F.regexp_replace("station_name", "[^0-9]", "").alias("digits"))

    def key(length: Column, number: int, start: Column, size: Column) -> Column:
        return F.struct(length.alias("length"), F.lit(number).alias("piece"),
                        F.substring("station_name", start + 1, size).alias("text"))

    entered = names.select("station_name", "endpoints", "digits", F.explode(F.array(*(
        key(F.col("length"), k, start, size) for k, (start, size) in enumerate(_pieces(F.col("length"), most))))).alias("key"))
    places = []
    for longer in range(-most, most + 1):
        other = F.col("length") + longer
        for k, (start, size) in enumerate(_pieces(other, most)):
            places += [F.when((other >= 0) & (start + move >= 0), key(other, k, start + move, size))
                       for move in range(-most, most + 1)]
    looked_up = names.select(F.col("station_name").alias("name_a"), F.col("endpoints").alias("endpoints_a"), "digits",
                             F.explode(F.array_distinct(F.array(*places))).alias("key"))
    edits = F.levenshtein("name_a", "name_b")
    pairs = (looked_up.join(entered.withColumnsRenamed({"station_name": "name_b", "endpoints": "endpoints_b"}), ["digits", "key"])
             .where(F.col("name_a") < F.col("name_b")).select("name_a", "name_b", "endpoints_a", "endpoints_b").distinct()
             .withColumn("edits", edits).where(F.col("edits").between(1, most)))
    a, b = (history.select("station_id", F.col("station_name").alias(n)) for n in ("name_a", "name_b"))
    shared = a.join(b, "station_id").where("name_a < name_b").select("name_a", "name_b", F.lit(True).alias("shared")).distinct()
    return pairs.join(shared, ["name_a", "name_b"], "left").select(
        "name_a", "name_b", F.col("edits").cast("int"), "endpoints_a", "endpoints_b",
        F.coalesce("shared", F.lit(False)).alias("shared_id"))


def stored_periods(kept: DataFrame, path: str) -> SmallTable:
    """The name periods of all stations, written to ``path`` as well."""
    periods = SmallTable(name_periods(names_by_day(kept)))
    periods.df.write.mode("overwrite").parquet(path)
    return periods
