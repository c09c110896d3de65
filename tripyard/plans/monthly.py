"""Load delivered files month by month, each batch into what the one before left."""

import logging

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tripyard.operators import materialize
from tripyard.plans import merge
from tripyard.plans.categories import dimension_table
from tripyard.plans.quality import check_warehouse_types
from tripyard.plans.star import DuplicateRideIdError, TripBuild
from tripyard.schemas import FACT_COLUMNS, FACT_SCHEMA, MEMBERS_SCHEMA, RIDEABLE_SCHEMA, STATION_SCHEMA
from tripyard.sources.landing import accepted_paths
from tripyard.sources.snapshots import Snapshot, SnapshotWarehouse

log = logging.getLogger(__name__)

STORED_STATIONS = StructType([STATION_SCHEMA["station_id"], STATION_SCHEMA["station_name"],
                              StructField("lat", DecimalType(7, 4)), StructField("lng", DecimalType(7, 4))])


def _month(column: str) -> Column:
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("unknown"))


class MonthlyLoad:
    """Batches of landing files, by the month in which they landed, merged into a warehouse.

    ``seed`` holds the tables trips, stations, members and rideable that the first
    batch starts from. Trips are stored by the month they started in, and a batch rewrites only
    the months of its own trips and of the earlier versions they replace.
    """

    def __init__(self, warehouse: SnapshotWarehouse, trip_records: DataFrame, landing_files: DataFrame,
                 seed: dict[str, DataFrame]):
        self.warehouse, self.trip_records, self.landing_files, self.seed = warehouse, trip_records, landing_files, seed

    def months(self) -> list[str]:
        """Months in which files fit to load have landed, oldest first."""
        accepted = self.landing_files.join(accepted_paths(self.landing_files).withColumnRenamed("source_file", "file_path"),
                                           "file_path", "left_semi")
        return sorted(r[0] for r in accepted.select(_month("modified_at")).distinct().collect())

    def table(self, snapshot: Snapshot, name: str, schema: StructType) -> DataFrame:
        """A table as a snapshot names it, or as the seed has it before the first batch."""
        if not snapshot.number:
            return self.seed[name].select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
        return self.warehouse.read(list(snapshot.paths.get(name, {}).values()), schema)

    def _merged_trips(self, snapshot: Snapshot, new: DataFrame) -> dict[str, str]:
        old, parts = self.table(snapshot, "trips", FACT_SCHEMA), snapshot.paths.get("trips", {})
        if snapshot.number:
            replaced = old.join(new.select(F.col("ride_id").alias("new_id")), F.col("ride_id").eqNullSafe(F.col("new_id")),
                                "left_semi")
            months = {r[0] for r in new.select(_month("started_at")).union(replaced.select(_month("started_at")))
                      .distinct().collect()}
            old = self.warehouse.read([path for month, path in parts.items() if month in months], FACT_SCHEMA)
            parts = {month: path for month, path in parts.items() if month not in months}
        merged = materialize(merge.incremental_trip_upsert(new, old).withColumn("month", _month("started_at")))
        return parts | self.warehouse.write(merged, "trips", "month")

    def load(self, month: str) -> Snapshot:
        """Merge one month's files; raises before any table changes when a ride ID repeats or a value is too long."""
        snapshot = self.warehouse.current()
        build = TripBuild(self.trip_records, self.landing_files.where(_month("modified_at") == month))
        build.check_unique_ride_ids()
        codes = materialize(merge.category_code_merge(self.table(snapshot, "members", MEMBERS_SCHEMA),
                                                      self.table(snapshot, "rideable", RIDEABLE_SCHEMA), build.categories))
        new = materialize(merge.recode_fact(build.fact_with_lineage, codes))
        members, rideable = dimension_table(codes, "members"), dimension_table(codes, "rideable")
        check_warehouse_types(new, build.stations, members, rideable)
        stations = merge.station_dimension_merge(self.table(snapshot, "stations", STORED_STATIONS), build.stations)
        return self.warehouse.commit(month, {
            "members": self.warehouse.write(members, "members"), "rideable": self.warehouse.write(rideable, "rideable"),
            "stations": self.warehouse.write(stations, "stations"), "trips": self._merged_trips(snapshot, new)})

    def run(self) -> DataFrame:
        """Load all months from the last one loaded on, which may have got more files since; return the trips.

        A month in which a ride ID repeats is not loaded and ends the run.
        """
        last = self.warehouse.current().label
        for month in self.months():
            if last is None or month >= last:
                try:
                    self.load(month)
                except DuplicateRideIdError as error:
                    log.error("files of %s are not loaded, and none after them: %s", month, error)
                    break
        return self.table(self.warehouse.current(), "trips", FACT_SCHEMA).select(*FACT_COLUMNS)
