"""Structural properties of the build that must hold on any input."""

import pytest
from pyspark.sql import functions as F

from tripyard.plans.star import DuplicateRideIdError, TripBuild
from tripyard.sources.tables import read_table
from tests import golden
from tests.sql_compare import rows_of


@pytest.fixture(scope="module")
def build(spark, odd_folder):
    return TripBuild.from_folder(spark, odd_folder)


def test_repairs_keep_every_kept_row(build):
    n = build.kept.count()
    assert build.recovered.count() == n
    assert build.resolved.count() == n
    assert build.fact_with_lineage.count() == n


def test_resolved_ids_never_null(build):
    assert build.resolved.where(F.col("start_station_id").isNull() | F.col("end_station_id").isNull()).count() == 0


def test_dimension_keys_unique_and_codes_contiguous(build):
    assert build.stations.groupBy("station_id").count().where("count > 1").count() == 0
    for dim in ("members", "rideable"):
        codes = sorted(r.code for r in build.categories.where(F.col("dimension") == dim).collect())
        assert codes == list(range(len(codes)))


def test_partitioning_does_not_change_results(spark, small_folder):
    trips = read_table(spark, small_folder, "trip_records")
    landing = read_table(spark, small_folder, "landing_files")
    a = TripBuild(trips, landing)
    b = TripBuild(trips.repartition(7, "ride_id"), landing.repartition(3))
    assert rows_of(a.fact_with_lineage.collect()) == rows_of(b.fact_with_lineage.collect())
    assert rows_of(a.stations_ordered.collect()) == rows_of(b.stations_ordered.collect())


def test_repeated_ride_id_fails_the_gate(spark):
    trips = list(golden.TRIPS) + [golden.TRIPS[0]]
    build = TripBuild(golden.trip_records(spark, trips), golden.landing_files(spark))
    assert build.repeated_ride_ids.collect()[0].copies == 2
    with pytest.raises(DuplicateRideIdError):
        build.check_unique_ride_ids()


def test_repeated_ride_id_on_a_dropped_row_passes(spark):
    dropped_copy = ("r1", "classic_bike", "2024-01-07 08:00:00", None, None, None, None, None,
                    None, None, 40.7, -74.0, "member")
    build = TripBuild(golden.trip_records(spark, list(golden.TRIPS) + [dropped_copy]), golden.landing_files(spark))
    build.check_unique_ride_ids()


def test_rejected_files_are_listed_not_loaded(spark):
    bad_header = golden.HEADER.replace("member_casual", "Member_Casual")
    landing = golden.landing_files(spark, ((golden.FILE, bad_header, 1000),))
    build = TripBuild(golden.trip_records(spark), landing)
    row = build.manifest.first()
    assert (row.accepted, row.missing, row.rows) == (False, ["member_casual"], None)
    assert build.accepted.count() == 0
