"""Plan shape: trip rows stay in the JVM, scans are pruned, lookups are broadcast."""

import pytest

from tripyard.plans import reports
from tripyard.plans.star import TripBuild


@pytest.fixture(scope="module")
def build(spark, small_folder):
    return TripBuild.from_folder(spark, small_folder)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_fact(build):
    plan = _plan(build.fact)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_station_lookups_are_broadcast(build):
    plan = _plan(build.resolved)
    assert plan.count("BroadcastHashJoin") >= 4


def test_reports_without_stations_read_few_columns_and_repair_nothing(build):
    df = reports.rides_by_hour(build.trips)
    df.collect()
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line and "started_at" in line)
    assert "rideable_type" not in scan and "line_no" not in scan
    assert plan.split("== Initial Plan ==")[0].count("Join") == 1  # the accepted-file filter


def test_new_rows_show_in_the_next_report(spark, small_folder, scratch):
    from tripyard import jobs
    trips = spark.read.parquet(f"{small_folder}/trip_records.parquet")
    spark.read.parquet(f"{small_folder}/landing_files.parquet").write.parquet(f"{scratch}/landing_files.parquet")
    trips.limit(500).write.parquet(f"{scratch}/trip_records.parquet")
    before = jobs.total_rides(spark, scratch).first().rides
    trips.limit(500).write.mode("append").parquet(f"{scratch}/trip_records.parquet")
    assert jobs.total_rides(spark, scratch).first().rides == 2 * before > 0
