"""The seven-trip fixture: every cleaning rule gives the hand-worked result."""

import pytest
from tripyard.plans.star import TripBuild
from tests import golden


@pytest.fixture(scope="module")
def build(spark):
    return TripBuild(golden.trip_records(spark), golden.landing_files(spark))


def test_category_codes_in_first_seen_order(build):
    got = {(r.dimension, r.label): r.code for r in build.categories.collect()}
    assert got == {("members", "member"): 0, ("members", "casual"): 1,
                   ("rideable", "classic_bike"): 0, ("rideable", "electric_bike"): 1,
                   ("rideable", "docked_bike"): 2}


def test_station_dimension_in_endpoint_order(build):
    rows = build.stations_ordered.orderBy("pos").collect()
    assert [(r.station_id, r.station_name, r.lat, r.lng) for r in rows] == [
        ("100", "Alpha", 40.7, -74.0), ("200", "Beta", 40.71, -74.01),
        ("400", "Delta", 40.72, -74.02), ("300", "Gamma", 40.72, -74.02)]


def test_fact_station_ids_and_durations(build):
    enriched = {r.ride_id: r for r in build.enriched.collect()}
    expected = {
        "r1": ("100", "200", 10.0, 8, "Sunday"),
        "r2": ("100", "200", 20.0, 9, "Sunday"),
        "r4": ("200", "300", 1.0, 7, "Monday"),
        "r5": ("200", "300", None, 8, "Monday"),
        "r6": ("-1", "201", 1440.0, 17, "Monday"),
        "r7": ("300", "100", None, 23, "Tuesday"),
    }
    got = {k: (r.start_station_id, r.end_station_id, r.trip_duration_min, r.start_hour, r.weekday)
           for k, r in enriched.items()}
    assert got == expected
    assert enriched["r6"].end_station_name is None


def test_alias_removed_but_kept_on_trips(build):
    ids = {r.station_id for r in build.stations.collect()}
    assert "201" not in ids
    assert build.fact.where("end_station_id = '201'").count() == 1


def test_fallback_policy_keeps_the_trip_id(spark):
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark), coord_policy="fallback")
    got = {r.ride_id: (r.start_station_id, r.end_station_id) for r in build.fact.collect()}
    assert got == {"r1": ("100", "200"), "r2": ("100", "200"), "r4": ("200", "300"), "r5": ("200", "300"),
                   "r6": ("-1", "201"), "r7": ("400", "100")}


def test_strict_null_keys_recover_nothing_from_missing_positions(spark):
    from tripyard.plans.stations import drop_empty_endpoints, recover_station_info
    # Invented rows: both start without coordinates, the second also without a station ID.
    trips = [("n1", "classic_bike", "2024-01-07 08:00:00", "2024-01-07 08:10:00", "Alpha", "100", "Beta", "200",
              None, None, 40.71, -74.01, "member"),
             ("n2", "classic_bike", "2024-01-07 09:00:00", "2024-01-07 09:10:00", "Gamma", None, "Beta", "200",
              None, None, 40.71, -74.01, "member")]
    kept = drop_empty_endpoints(golden.trip_records(spark, trips))
    loose = {r.ride_id: r.start_station_id for r in recover_station_info(kept).collect()}
    strict = {r.ride_id: r.start_station_id for r in recover_station_info(kept, null_keys_match=False).collect()}
    assert loose["n2"] == "100" and strict["n2"] is None


def test_station_views_can_rank_arrivals(spark, small_folder):
    from tripyard import jobs
    got = {r.station_name: r.rides for r in
           jobs.station_view_by_end(spark, small_folder).where("view_type = 'All Stations'").collect()}
    ends = jobs.enriched_trips(spark, small_folder).groupBy("end_station_name").count().collect()
    assert {name: n for name, n in got.items() if n} == {r.end_station_name: r["count"] for r in ends}


def test_a_delivered_station_id_outranks_a_position(spark, small_folder):
    from tripyard import jobs
    from tripyard.functions.station_ids import normalize_station_id
    raw = (spark.read.parquet(f"{small_folder}/relocation_trips.parquet")
           .select("ride_id", normalize_station_id("end_station_id").alias("delivered")).where("delivered IS NOT NULL"))
    fact = jobs.coord_policy_fallback_fact(spark, small_folder).join(raw, "ride_id")
    assert fact.count() > 0 and fact.where("end_station_id != delivered").count() == 0
