"""Star-schema files and warehouse tables: lossless round trips, part caps, type limits, reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans.etl import run_trip_star_etl
from tripyard.plans.quality import late_arrival_report
from tripyard.plans.star import TripBuild
from tripyard.schemas import FACT_SCHEMA, STATION_SCHEMA
from tripyard.sources.warehouse import (
    create_star_schema, load_star_schema, read_csv_table, write_csv_table,
)
from tests import golden
from tests.sql_compare import rows_of


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    rows = [("s1", " padded name ", 40.1234, -73.5),
            ("s2", "", None, None),
            ("s3", None, 1.0, 2.0),
            ("s4", 'comma, "quoted"', 0.0001, -0.0),
            ("s5", "Zhōu Ln & Harrow St\t", 40.71004999, -74.0)]
    df = spark.createDataFrame(rows, STATION_SCHEMA)
    write_csv_table(df, f"{scratch}/stations", single_file=True)
    back = read_csv_table(spark, f"{scratch}/stations", STATION_SCHEMA)
    assert rows_of(back.collect()) == rows_of(df.collect())


def test_timestamps_keep_microseconds(spark, scratch):
    ts = dt.datetime(2024, 1, 8, 7, 0, 0, 900123)
    df = spark.createDataFrame([("r", 1, 0, ts, None, "1", "-1")], FACT_SCHEMA)
    write_csv_table(df, f"{scratch}/trips")
    assert read_csv_table(spark, f"{scratch}/trips", FACT_SCHEMA).first().started_at == ts


def test_trip_parts_respect_the_row_cap(spark, scratch):
    df = spark.range(25).select(F.col("id").cast("string").alias("ride_id")).coalesce(1)
    write_csv_table(df, f"{scratch}/parts", max_rows_per_file=10)
    parts = sorted(f for f in os.listdir(f"{scratch}/parts") if f.endswith(".csv"))
    sizes = [sum(1 for _ in open(f"{scratch}/parts/{p}")) - 1 for p in parts]
    assert sorted(sizes) == [5, 10, 10]


def test_build_write_and_load_twice_is_idempotent(spark, scratch):
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark))
    run = run_trip_star_etl(build, f"{scratch}/star")
    assert run.written and run.report["row_counts"]["trips"] == 6
    create_star_schema(spark, "wh_test", location=f"{scratch}/wh")
    load_star_schema(spark, f"{scratch}/star", "wh_test")
    first = rows_of(spark.table("wh_test.trips").collect())
    load_star_schema(spark, f"{scratch}/star", "wh_test")
    assert rows_of(spark.table("wh_test.trips").collect()) == first
    assert first == rows_of(build.fact.collect())
    assert spark.table("wh_test.stations").schema["lat"].dataType.simpleString() == "decimal(7,4)"


def test_over_long_station_id_fails_the_load(spark, scratch):
    star = f"{scratch}/star"
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark))
    run_trip_star_etl(build, star)
    long_id = spark.createDataFrame([("x" * 21, "Alpha", 40.7, -74.0)], STATION_SCHEMA)
    write_csv_table(long_id, f"{star}/stations", single_file=True)
    create_star_schema(spark, "wh_long", location=f"{scratch}/wh")
    with pytest.raises(Exception):
        load_star_schema(spark, star, "wh_long")


def test_no_accepted_file_writes_nothing(spark, scratch):
    landing = golden.landing_files(spark, (("notes.txt", golden.HEADER, 10),))
    run = run_trip_star_etl(TripBuild(golden.trip_records(spark), landing), f"{scratch}/star")
    assert not run.written and not os.path.exists(f"{scratch}/star")


def test_storage_report_counts_bytes_on_disk(spark, scratch):
    from tripyard.plans.etl import storage_reduction
    build = TripBuild(golden.trip_records(spark), golden.landing_files(spark))
    out = f"{scratch}/star"
    run_trip_star_etl(build, out, max_rows_per_file=2)
    report = {r.table_name: r for r in storage_reduction(build, out).collect()}
    for table in ("trips", "stations", "members", "rideable"):
        files = [f for f in os.listdir(f"{out}/{table}") if not f.startswith(("_", "."))]
        assert report[table].files == len(files)
        assert report[table].size_bytes == sum(os.path.getsize(f"{out}/{table}/{f}") for f in files)
    for part in os.listdir(f"{out}/trips"):
        if part.endswith(".csv"):
            assert sum(1 for _ in open(f"{out}/trips/{part}")) - 1 <= 2
    assert report["input"].size_bytes == 1000
    total = sum(report[t].size_bytes for t in ("trips", "stations", "members", "rideable"))
    assert report["output"].size_bytes == total
    assert report["output"].reduction_pct == pytest.approx(100.0 * (1000 - total) / 1000)


def test_line_breaks_in_names_survive_the_star_files(spark, scratch):
    stations = spark.createDataFrame([("1", 'Dock "A"\nNorth, upper', None, None)], STATION_SCHEMA)
    write_csv_table(stations, f"{scratch}/stations", single_file=True)
    assert read_csv_table(spark, f"{scratch}/stations", STATION_SCHEMA).collect() == stations.collect()


def test_accepted_files_without_rows_and_no_accepted_files(spark, scratch):
    build = TripBuild(golden.trip_records(spark).limit(0), golden.landing_files(spark))
    assert run_trip_star_etl(build, f"{scratch}/empty").written
    none = TripBuild(golden.trip_records(spark), golden.landing_files(spark).limit(0))
    sizes = {r.table_name: r.size_bytes for r in jobs.storage_reduction(spark, none).collect()}
    assert sizes == {"input": 0, "output": 0, "trips": 0, "stations": 0, "members": 0, "rideable": 0}


def test_only_real_months_count_as_monthly_files(spark):
    manifest = spark.createDataFrame([("202413-x.csv", "202413-x.csv", True), ("202402-x.csv", "202402-x.csv", True)],
                                     "file_path string, file_name string, accepted boolean")
    rows = spark.createDataFrame([("202402-x.csv", None)], "source_file string, started_at timestamp_ntz")
    assert [r.file_month for r in late_arrival_report(manifest, rows).collect()] == ["2024-02"]
