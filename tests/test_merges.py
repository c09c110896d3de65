"""Warehouse upkeep: atomic publishing, idempotent merges, resumable loads."""

import datetime as dt

from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import merge
from tripyard.plans.categories import merge_category_codes
from tripyard.plans.star import TripBuild
from tripyard.schemas import FACT_SCHEMA
from tripyard.sources.warehouse import create_star_schema, publish_table
from tests import golden
from tests.sql_compare import rows_of


def test_publish_switches_whole_versions(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pub_test LOCATION '{scratch}/db'")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    v1 = publish_table(spark, first, "pub_test.t", scratch)
    assert rows_of(spark.table("pub_test.t").collect()) == rows_of(first.collect())
    v2 = publish_table(spark, second, "pub_test.t", scratch)
    assert v1 != v2
    assert rows_of(spark.table("pub_test.t").collect()) == rows_of(second.collect())
    assert rows_of(spark.read.parquet(v1).collect()) == rows_of(first.collect())


def test_merges_are_idempotent(spark):
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark))
    existing = spark.createDataFrame([("members", "casual", 0), ("members", "member", 1),
                                      ("rideable", "electric_bike", 0)], "dimension string, label string, code int")
    codes = merge_category_codes(existing, build.categories)
    got = {(r.dimension, r.label): r.code for r in codes.collect()}
    assert got[("members", "casual")] == 0 and got[("rideable", "classic_bike")] == 1
    assert got[("rideable", "docked_bike")] == 2
    again = merge_category_codes(codes, build.categories)
    assert rows_of(again.collect()) == rows_of(codes.collect())

    new = merge.recode_fact(build.fact_with_lineage, codes)
    old = new.limit(2).withColumn("ended_at", F.lit(None).cast("timestamp_ntz")).unionByName(
        spark.createDataFrame([("old1", 0, 0, None, None, "1", "2")] * 2, new.schema))
    once = merge.incremental_trip_upsert(new, old)
    twice = merge.incremental_trip_upsert(new, once)
    assert rows_of(once.collect()) == rows_of(twice.collect())
    assert once.count() == new.count() + 1
    status = {r.ride_id: r.status for r in merge.fact_reconciliation(new, old).collect()}
    assert status["old1"] == "only_old" and list(status.values()).count("changed") == 2


def test_resumed_loads_run_once(spark, scratch):
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark))
    create_star_schema(spark, "resume_test", location=f"{scratch}/db")
    spark.sql("CREATE TABLE resume_test.load_runs (run_id BIGINT, file_path STRING, started_at TIMESTAMP_NTZ, "
              "finished_at TIMESTAMP_NTZ, status STRING, rows_loaded BIGINT) USING parquet")
    spark.sql("INSERT INTO resume_test.load_runs VALUES (7, '202401-tripdata-00000.csv', "
              "TIMESTAMP_NTZ'2024-01-01 00:00:00', NULL, 'running', NULL)")
    pending = merge.unfinished_loads(build.manifest, build.landing_files, spark.table("resume_test.load_runs"))
    row = pending.first()
    assert (row.attempts, row.last_status, row.rows) == (1, "running", 7)
    merge.load_pending_files(spark, pending, build.fact_with_lineage, "resume_test.trips",
                             "resume_test.load_runs", dt.datetime(2024, 2, 2, 0, 0, 0), scratch)
    assert spark.table("resume_test.trips").count() == 6
    runs = spark.table("resume_test.load_runs").where("status = 'succeeded'").collect()
    assert [(r.run_id, r.rows_loaded) for r in runs] == [(8, 6)]
    assert merge.unfinished_loads(build.manifest, build.landing_files,
                                  spark.table("resume_test.load_runs")).count() == 0


def test_loads_repeat_without_doubling_trips(spark, scratch):
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark))
    create_star_schema(spark, "repeat_test", location=f"{scratch}/db")
    spark.sql("CREATE TABLE repeat_test.load_runs (run_id BIGINT, file_path STRING, started_at TIMESTAMP_NTZ, "
              "finished_at TIMESTAMP_NTZ, status STRING, rows_loaded BIGINT) USING parquet")
    pending = merge.unfinished_loads(build.manifest, build.landing_files, spark.table("repeat_test.load_runs"))
    for _ in range(2):  # the second load is one whose attempt was never recorded, or of a file that changed
        merge.load_pending_files(spark, pending, build.fact_with_lineage, "repeat_test.trips",
                                 "repeat_test.load_runs", dt.datetime(2024, 2, 2), scratch)
        assert spark.table("repeat_test.trips").count() == 6


def test_trips_without_an_id_are_merged_once(spark):
    new = spark.createDataFrame([(None, 0, 0, None, None, "1", "2"), ("a", 0, 0, None, None, "1", "2")], FACT_SCHEMA)
    old = spark.createDataFrame([(None, 1, 1, None, None, "7", "8")], FACT_SCHEMA)
    once = merge.incremental_trip_upsert(new, old)
    assert once.count() == 2
    assert rows_of(merge.incremental_trip_upsert(new, once).collect()) == rows_of(once.collect())


def test_warehouse_merges_continue_from_each_other(spark, small_folder, scratch):
    database = f"continue_{scratch.rsplit('-', 1)[1]}".lower().replace("_", "x")
    trips = spark.read.parquet(f"{small_folder}/trip_records.parquet")
    files = [r.source_file for r in trips.where("source_file rlike '^2024.*csv$'").select("source_file").distinct()
             .orderBy("source_file").collect()]
    seen = set()
    for n, part in enumerate((files[::2], files[1::2])):
        folder = f"{scratch}/batch{n}"
        for t in ("landing_files", "dim_members", "dim_rideable", "fact_trips"):
            spark.read.parquet(f"{small_folder}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
        trips.where(F.col("source_file").isin(part)).write.parquet(f"{folder}/trip_records.parquet")
        merged = jobs.incremental_trip_upsert(spark, folder, database)
        seen |= {r.ride_id for r in TripBuild.from_folder(spark, folder).kept.select("ride_id").collect()}
        assert seen <= {r.ride_id for r in merged.select("ride_id").collect()}


def test_files_that_share_a_ride_are_not_loaded(spark, scratch):
    """Invented rows: two files share ride x, one repeats a missing ID, one is fit to load."""
    create_star_schema(spark, "shared_test", location=f"{scratch}/db")
    spark.sql("CREATE TABLE shared_test.load_runs (run_id BIGINT, file_path STRING, started_at TIMESTAMP_NTZ, "
              "finished_at TIMESTAMP_NTZ, status STRING, rows_loaded BIGINT) USING parquet")
    rows = [("x", "a"), ("y", "a"), ("x", "b"), (None, "c"), (None, "c"), ("z", "d")]
    fact = spark.createDataFrame([(ride, 0, 0, None, None, "1", "2", file) for ride, file in rows],
                                 ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA)
                                 + ", source_file string")
    pending = spark.createDataFrame([(f,) for f in "abcde"], "file_path string")
    runs = merge.load_pending_files(spark, pending, fact, "shared_test.trips", "shared_test.load_runs",
                                    dt.datetime(2024, 2, 2), scratch)
    assert {r.file_path: (r.status, r.rows_loaded) for r in runs.collect()} == {
        "a": ("failed", None), "b": ("failed", None), "c": ("failed", None), "d": ("succeeded", 1), "e": ("succeeded", 0)}
    assert [r.ride_id for r in spark.table("shared_test.trips").collect()] == ["z"]
