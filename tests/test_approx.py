"""Estimates stay within their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from tripyard.plans import approx, reports
from tripyard.plans.star import TripBuild


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    return TripBuild.from_folder(spark, f"{data_dir}/sf0.01").enriched


def test_distinct_stations_by_month(trips):
    est = {r.month: r.stations for r in approx.approx_distinct_stations_by_month(trips).collect()}
    exact = {r.month: r.n for r in trips.where("start_station_id != '-1'")
             .groupBy(F.date_format("started_at", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("start_station_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert est[m] == n if n < 100 else abs(est[m] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(trips):
    got = {r.member_casual: r for r in approx.approx_duration_quantiles(trips).collect()}
    values = {}
    for r in trips.where("trip_duration_min IS NOT NULL").select("member_casual", "trip_duration_min").collect():
        values.setdefault(r.member_casual, []).append(r.trip_duration_min)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].valid_rides == n
        for q, v in ((0.5, got[key].p50_min), (0.9, got[key].p90_min)):
            share = sum(1 for x in vals if x <= v) / n
            assert abs(share - q) <= 0.01 + 1 / n


def test_heavy_hitter_stations(trips):
    n = trips.count()
    got = {r.start_station_id: r.rides for r in approx.approx_top_start_stations(trips).collect()}
    exact = {r.start_station_id: r["count"] for r in trips.where("start_station_id != '-1'")
             .groupBy("start_station_id").count().collect()}
    for sid, c in exact.items():
        if c >= 0.01 * n:
            assert sid in got
        if c < 0.009 * n:
            assert sid not in got
    for sid, c in got.items():
        assert abs(c - exact[sid]) <= 0.001 * n


def test_exact_percentiles_match_a_sort(trips):
    got = {r.member_casual: r for r in reports.duration_percentiles(trips).collect()}
    values = {}
    for r in trips.where("trip_duration_min IS NOT NULL").select("member_casual", "trip_duration_min").collect():
        values.setdefault(r.member_casual, []).append(r.trip_duration_min)
    for key, vals in values.items():
        vals.sort()
        for name, q in (("p50_min", 0.5), ("p90_min", 0.9), ("p99_min", 0.99)):
            k = next(i for i in range(len(vals)) if (i + 1) * 100 >= round(q * 100) * len(vals))
            assert getattr(got[key], name) == vals[k]
