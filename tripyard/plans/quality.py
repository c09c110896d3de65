"""Data-quality checks and run reports.

Checks are DataFrames: an empty result means the check passed. Reports are
single small aggregates so they can be logged or stored next to the tables.
"""

from pyspark.sql import DataFrame, Window, functions as F

from tripyard.functions import epoch_seconds, safe_ratio
from tripyard.functions.station_ids import WHITE_SPACE_CLASS
from tripyard.operators import sized_broadcast
from tripyard.schemas import RAW_COLUMNS, RAW_SCHEMA, UNKNOWN_STATION, WAREHOUSE_TEXT_LIMITS
from pyspark.sql import types as T


def duplicate_station_names(stations: DataFrame) -> DataFrame:
    """Stations whose name is shared by another station row (a warning, not a failure)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("station_name"))
    return (stations.withColumn("name_count", n.cast("bigint")).where(F.col("name_count") > 1)
            .select("station_id", "station_name", "lat", "lng", "name_count"))


def row_drop_summary(accepted: DataFrame, kept_condition) -> DataFrame:
    """Rows in, kept, dropped, and the dropped percentage (0 for no input), in one pass."""
    out = accepted.agg(F.count(F.lit(1)).cast("bigint").alias("rows_in"),
                       F.count_if(kept_condition).cast("bigint").alias("rows_out"))
    return out.select("rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
                      (F.lit(100.0) * safe_ratio(F.col("rows_in") - F.col("rows_out"), F.col("rows_in")))
                      .alias("drop_pct"))


def unknown_station_rate(fact: DataFrame) -> DataFrame:
    """Trips, unknown starts and ends (``-1``), and ``100 * unknown / (2 * trips)`` (0 for no trips)."""
    out = fact.agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                   F.count_if(F.col("start_station_id") == UNKNOWN_STATION).cast("bigint").alias("unknown_starts"),
                   F.count_if(F.col("end_station_id") == UNKNOWN_STATION).cast("bigint").alias("unknown_ends"))
    return out.withColumn("unknown_pct", F.lit(100.0) * safe_ratio(
        F.col("unknown_starts") + F.col("unknown_ends"), F.col("trips") * 2))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _blank(col: str):
    return F.col(col).isNotNull() & (F.regexp_replace(F.col(col), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "") == "")


def column_null_profile(trip_records: DataFrame) -> DataFrame:
    """Per delivered file and raw column: rows, null values and blank text values.

    One aggregate per file computes all 13 columns' counters (combined on the
    map side); only the small per-file result is unpivoted into rows.
    """
    text = {f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(RAW_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append((F.count_if(_blank(c)) if c in text else F.lit(0).cast("bigint")).alias(f"_b{i}"))
    per_file = trip_records.groupBy("source_file").agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_values"),
                 F.col(f"_b{i}").cast("bigint").alias("blank_values"))
        for i, c in enumerate(RAW_COLUMNS)
    ]))
    return per_file.select("source_file", F.col("_rows").cast("bigint").alias("rows"), rows).select(
        "source_file", "column_name", "rows", "null_values", "blank_values")


def duplicate_ride_report(trip_records: DataFrame) -> DataFrame:
    """Ride IDs delivered more than once, with copies, files, and the raw columns that differ.

    A column differs when its copies hold two distinct non-null values (min
    differs from max) or mix null with non-null values. One aggregate per ride
    ID; the only distinct count (files) is planned in two combining phases, so a
    ride ID delivered very often does not overload one task.
    """
    aggs = [F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")]
    for i, c in enumerate(RAW_COLUMNS):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    per = trip_records.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(*aggs).where(F.col("copies") > 1)
    changed = [F.when((F.col(f"_lo{i}") != F.col(f"_hi{i}"))
                      | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("copies"))), F.lit(c))
               for i, c in enumerate(RAW_COLUMNS)]
    return per.select("ride_id", F.col("copies").cast("bigint"), F.col("files").cast("bigint"),
                      F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"))


def duration_outlier_report(trips: DataFrame) -> DataFrame:
    """Trips per rider type and duration status: valid, or why the duration is blanked.

    Reasons, from whole-second boundaries between start and end: ``missing start``, ``missing end``,
    ``negative``, ``under 1 minute``, ``over 24 hours``; otherwise ``valid``.
    Such trips stay in every count; only their duration is left out of averages.
    """
    secs = epoch_seconds("ended_at") - epoch_seconds("started_at")
    status = (F.when(F.col("started_at").isNull(), F.lit("missing start"))
              .when(F.col("ended_at").isNull(), F.lit("missing end"))
              .when(secs < 0, F.lit("negative"))
              .when(secs < 60, F.lit("under 1 minute"))
              .when(secs > 86400, F.lit("over 24 hours"))
              .otherwise(F.lit("valid")))
    return trips.groupBy("member_casual", status.alias("duration_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"))


def late_arrival_report(manifest: DataFrame, trip_records: DataFrame) -> DataFrame:
    """Per accepted monthly file (name starting ``YYYYMM``): rows, rows before and after that month.

    The file list is broadcast behind a size check, so trip rows are counted
    where they are read.
    """
    files = (manifest.where(F.col("accepted") & F.col("file_name").rlike("^[0-9]{4}(0[1-9]|1[0-2])"))
             .select("file_path", F.to_timestamp_ntz(F.concat(F.substring("file_name", 1, 6), F.lit("01")),
                                                     F.lit("yyyyMMdd")).alias("_month_start")))
    files = files.select("file_path", "_month_start",
                         F.date_format("_month_start", "yyyy-MM").alias("file_month"),
                         F.add_months("_month_start", 1).alias("_d_next"))
    files = files.withColumn("_next", F.to_timestamp_ntz(F.col("_d_next").cast("string")))
    files = sized_broadcast(files.drop("_d_next"))
    rows = trip_records.select(F.col("source_file").alias("file_path"), "started_at")
    counts = rows.join(files, "file_path").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("started_at") < F.col("_month_start")).alias("_late"),
        F.count_if(F.col("started_at") >= F.col("_next")).alias("_future"))
    return files.join(counts, "file_path", "left").select(
        "file_path", "file_month",
        *[F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(dst)
          for src, dst in (("_rows", "rows"), ("_late", "late_rows"), ("_future", "future_rows"))])


class WarehouseTypeError(RuntimeError):
    """Raised before a load when a value does not fit its warehouse column."""


def check_warehouse_types(fact: DataFrame, stations: DataFrame, members: DataFrame, rideable: DataFrame) -> None:
    """Raise :class:`WarehouseTypeError` with the number of offending values per column, if any."""
    found = (warehouse_type_violations(fact, stations, members, rideable)
             .groupBy("table_name", "column_name").agg(F.count("*").alias("n"), F.max("length").alias("length")).collect())
    if found:
        shown = ", ".join(f"{r.n} in {r.table_name}.{r.column_name} (up to {r.length} characters)" for r in found)
        raise WarehouseTypeError(f"values too long for the warehouse: {shown}; warehouse_type_validation lists them all")


def warehouse_type_violations(fact: DataFrame, stations: DataFrame, members: DataFrame,
                              rideable: DataFrame) -> DataFrame:
    """Values longer than their warehouse column allows (length in Unicode characters).

    An empty result lets the load proceed.
    """
    sources = {"trips": (fact, "ride_id"), "stations": (stations, "station_id"),
               "members": (members, "member_casual"), "rideable": (rideable, "rideable_type")}
    out = None
    for name, (df, key) in sources.items():  # one pass per table, whatever its number of limited columns
        checks = [F.struct(F.lit(column).alias("column_name"), F.char_length(column).cast("int").alias("length"),
                           F.lit(limit).alias("most"))
                  for (table, column), limit in WAREHOUSE_TEXT_LIMITS.items() if table == name]
        if not checks:
            continue
        part = (df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.inline(F.array(*checks)))
                .where("length > most").drop("most"))
        out = part if out is None else out.unionByName(part)
    return out
