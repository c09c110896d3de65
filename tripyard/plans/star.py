"""The trip star schema: fact plus station, rider-type and bike-type dimensions.

``TripBuild`` wires the cleaning steps over one set of inputs and keeps each
intermediate DataFrame, so queries share one definition of every step. Small
derived tables (category codes, stations) are materialized with a reliable
checkpoint the first time they are needed: they feed several broadcast joins,
their size is checked before broadcasting, and they survive executor loss.
Trip-sized frames stay lazy: Spark pipelines them from scan to sink, and small
and large inputs get the same plan. ``trips`` answers questions that need no
station without repairing any.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.functions import (
    epoch_seconds, start_hour, weekday_name, weekday_number, TRIP_MINUTES_MAX, TRIP_MINUTES_MIN,
)
from tripyard.operators import SmallTable, sized_broadcast
from tripyard.plans.categories import category_dimension, dimension_table, encode_categories
from tripyard.plans.stations import (
    drop_empty_endpoints, fill_station_ids, recover_station_info, station_dimension_with_order,
)
from tripyard.schemas import FACT_COLUMNS, LINEAGE_COLUMNS, RAW_COLUMNS
from tripyard.sources.landing import accepted_trip_rows, file_manifest
from tripyard.sources.tables import read_table


class DuplicateRideIdError(RuntimeError):
    """Raised before any write when a ride ID occurs in two surviving trips."""


class TripBuild:
    """Cleaning steps over delivered trip rows and the landing listing."""

    def __init__(self, trip_records: DataFrame, landing_files: DataFrame, coord_policy: str = "override"):
        self.trip_records = trip_records
        self.landing_files = landing_files
        self.coord_policy = coord_policy
        self.spark: SparkSession = trip_records.sparkSession

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "TripBuild":
        """Inputs read from ``<folder>/trip_records.parquet`` and ``<folder>/landing_files.parquet``."""
        return cls(read_table(spark, folder, "trip_records"), read_table(spark, folder, "landing_files"))

    # -- files ---------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        """One row per landing file: accepted, missing names, size_mb, rows."""
        return file_manifest(self.landing_files, self.trip_records)

    @cached_property
    def accepted(self) -> DataFrame:
        """Raw columns plus lineage of the rows of accepted files."""
        return accepted_trip_rows(self.trip_records, self.landing_files).select(*RAW_COLUMNS, *LINEAGE_COLUMNS)

    # -- dimensions and cleaning ---------------------------------------------
    @cached_property
    def categories(self) -> DataFrame:
        """``(dimension, label, code)`` over all accepted rows, before any row is dropped."""
        return self._categories.df

    @cached_property
    def _categories(self) -> SmallTable:
        return SmallTable(category_dimension(self.accepted))

    @cached_property
    def members(self) -> DataFrame:
        return dimension_table(self.categories, "members")

    @cached_property
    def rideable(self) -> DataFrame:
        return dimension_table(self.categories, "rideable")

    @cached_property
    def kept(self) -> DataFrame:
        """Accepted rows with some information on both endpoints."""
        return drop_empty_endpoints(self.accepted)

    @cached_property
    def recovered(self) -> DataFrame:
        """Kept rows with start and end details recovered and IDs normalized once."""
        return recover_station_info(self.kept)

    @cached_property
    def stations_ordered(self) -> DataFrame:
        """Station dimension with its endpoint order ``pos``, materialized."""
        return self._stations.df

    @cached_property
    def _stations(self) -> SmallTable:
        return SmallTable(station_dimension_with_order(self.recovered))

    @cached_property
    def stations(self) -> DataFrame:
        """Station dimension: ``station_id, station_name, lat, lng`` (positions rounded to 4 places)."""
        return self.stations_ordered.select("station_id", "station_name", "lat", "lng")

    @cached_property
    def resolved(self) -> DataFrame:
        """Recovered rows with both station IDs resolved (never null, ``-1`` when unknown)."""
        return fill_station_ids(self.recovered, self.stations_ordered, self._stations.rows, self.coord_policy)

    @cached_property
    def fact_with_lineage(self) -> DataFrame:
        """Fact columns plus ``source_file``, ``line_no`` and the raw category labels."""
        coded = encode_categories(self.resolved, self.categories, self._categories.rows)
        return coded.select(*FACT_COLUMNS, *LINEAGE_COLUMNS, "member_casual", "rideable_type")

    @cached_property
    def fact(self) -> DataFrame:
        """The trip fact in warehouse column order."""
        return self.fact_with_lineage.select(*FACT_COLUMNS)

    # -- checks --------------------------------------------------------------
    @cached_property
    def repeated_ride_ids(self) -> DataFrame:
        """Ride IDs (null as one value) in two or more kept rows, with their count."""
        return repeated_ride_ids(self.kept)

    def check_unique_ride_ids(self) -> None:
        """Raise :class:`DuplicateRideIdError` when any ride ID repeats among kept rows."""
        check_unique_ride_ids(self.kept)

    # -- reporting view ------------------------------------------------------
    @cached_property
    def trips(self) -> DataFrame:
        """Kept trips with the reporting columns that need no station: one scan and the accepted-file filter."""
        return self.kept.select("ride_id", "member_casual", "rideable_type", "started_at", *_time_columns())

    @cached_property
    def enriched(self) -> DataFrame:
        """Trips with labels, station names, start hour, weekday and valid duration."""
        return enrich_with_labels(self.fact_with_lineage, self.stations, self._stations.rows)

    @property
    def station_rows(self) -> int:
        """Row count of the materialized station dimension."""
        return self._stations.rows

    @property
    def category_rows(self) -> int:
        """Row count of the materialized category codes (both dimensions)."""
        return self._categories.rows


def repeated_ride_ids(trips: DataFrame) -> DataFrame:
    """Ride IDs (null as one value) of two or more trips, with their count."""
    return trips.groupBy("ride_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def check_unique_ride_ids(trips: DataFrame) -> None:
    """Raise :class:`DuplicateRideIdError` when any ride ID repeats among trips about to be written."""
    found = repeated_ride_ids(trips).agg(F.count("*").alias("ids"), F.max_by("ride_id", "copies").alias("most"),
                                         F.max("copies").alias("copies")).first()
    if found.ids:
        raise DuplicateRideIdError(f"{found.ids} ride_id values repeat among cleaned trips, most often {found.most!r} "
                                   f"({found.copies} times); ride_id_uniqueness lists them all")


def enrich_with_labels(fact: DataFrame, stations: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Reporting columns for a fact that still carries its category labels.

    The labels equal those a code lookup would give (codes are numbered by exact
    label), so only station names need a (size-checked broadcast) join.
    """
    names = sized_broadcast(stations.select("station_id", "station_name"), rows=station_rows)
    return _reporting_columns(fact, names)


def _time_columns() -> list:
    """Start hour, weekday and valid duration of a trip."""
    secs = epoch_seconds("ended_at") - epoch_seconds("started_at")
    valid_secs = F.when(secs.between(60 * TRIP_MINUTES_MIN, 60 * TRIP_MINUTES_MAX), secs)
    return [start_hour("started_at").alias("start_hour"), weekday_name("started_at").alias("weekday"),
            weekday_number("started_at").alias("weekday_num"), (valid_secs / F.lit(60.0)).alias("trip_duration_min"),
            F.col("ended_at"), valid_secs.alias("trip_duration_sec")]


def _reporting_columns(trips: DataFrame, names: DataFrame) -> DataFrame:
    s_start = names.select(F.col("station_id").alias("_s_id"), F.col("station_name").alias("start_station_name"))
    s_end = names.select(F.col("station_id").alias("_e_id"), F.col("station_name").alias("end_station_name"))
    out = (trips.join(s_start, trips["start_station_id"] == s_start["_s_id"], "left")
           .join(s_end, trips["end_station_id"] == s_end["_e_id"], "left"))
    return out.select(
        "ride_id", "member_casual", "rideable_type", "started_at", "start_station_id", "end_station_id",
        "start_station_name", "end_station_name", *_time_columns())


# Columns of the published reporting view; ``TripBuild.enriched`` also has
# ``ended_at`` and ``trip_duration_sec`` (whole seconds) for exact sums.
ENRICHED_COLUMNS = [
    "ride_id", "member_casual", "rideable_type", "started_at", "start_station_id", "end_station_id",
    "start_station_name", "end_station_name", "start_hour", "weekday", "weekday_num",
    "trip_duration_min",
]
