"""Raw CSV landing folders: listing, required header columns, reads bound by column name.

All files here are written by the test; their rows are invented.
"""

import os

import pytest

from tripyard import jobs
from tripyard.plans.star import DuplicateRideIdError, TripBuild
from tripyard.schemas import RAW_COLUMNS
from tripyard.sources.csv_files import (
    MISSING_VALUE_TOKENS, csv_records, landing_listing, parse_accepted, read_trip_csv, text_listing,
)
from tripyard.sources.landing import file_manifest
from tripyard.sources.warehouse import read_star_files

HEADER = ",".join(RAW_COLUMNS)


def _line(values):
    return ",".join(values)


ROW_A = ["a1", "classic_bike", "2024-01-07 08:00:00", "2024-01-07 08:10:00", '"Alpha ""Old"" Yard"', "100.0",
         "Beta", "200", "40.7", "-74.0", "40.71", "-74.01", "member"]
ROW_B = ["a2", "electric_bike", "2024-01-07 09:00:00.250", "2024-01-07 09:20:00", "", "", "Beta", "200",
         "40.7", "-74.0", "40.71", "-74.01", "casual"]


def _reordered(row, order):
    by_name = dict(zip(RAW_COLUMNS, row))
    return [by_name.get(c, "x") for c in order]


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "archive"))
    files = {
        "202401-tripdata-00000.csv": "\r\n".join([HEADER, _line(ROW_A), "", _line(ROW_B)]) + "\r\n",
        "202401-tripdata-00001.csv": None,  # reordered with an extra column
        "202401-tripdata-00002.csv": "\ufeff" + ",".join(f'"{c}"' for c in RAW_COLUMNS) + "\n" + _line(ROW_A) + "\n",
        "202401-tripdata-00003.csv": HEADER + "\n",
        "202401-tripdata-00004.csv": "",
        "202401-tripdata-00005.txt": HEADER + "\n" + _line(ROW_A) + "\n",
        "archive/202312-tripdata-00006.csv": HEADER + "\n" + _line(ROW_A) + "\n",
        "202401-tripdata-00007.csv": HEADER.replace("member_casual", "Member_Casual") + "\n" + _line(ROW_A) + "\n",
        "legacy-tripdata-00008.csv": "tripduration,starttime,stoptime,bikeid,usertype,birth year,gender\n1,2,3,4,5,6,7\n",
    }
    order = list(reversed(RAW_COLUMNS)) + ["dock_event_code"]
    files["202401-tripdata-00001.csv"] = "\n".join([",".join(order), _line(_reordered(ROW_B, order))]) + "\n"
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root


def test_manifest_of_a_landing_folder(spark, landing):
    listing = landing_listing(spark, landing)
    trips = read_trip_csv(spark, landing, listing)
    manifest = {r.file_path: r for r in file_manifest(listing, trips).collect()}
    assert {p for p, r in manifest.items() if r.accepted} == {
        "202401-tripdata-00000.csv", "202401-tripdata-00001.csv", "202401-tripdata-00002.csv",
        "202401-tripdata-00003.csv"}
    assert manifest["202401-tripdata-00000.csv"].rows == 2
    assert manifest["202401-tripdata-00003.csv"].rows == 0
    assert manifest["202401-tripdata-00007.csv"].missing == ["member_casual"]
    assert len(manifest["202401-tripdata-00004.csv"].missing) == 13
    assert manifest["legacy-tripdata-00008.csv"].accepted is False
    assert manifest["archive/202312-tripdata-00006.csv"].accepted is False


def test_rows_are_bound_by_name_and_typed(spark, landing):
    listing = landing_listing(spark, landing)
    trips = read_trip_csv(spark, landing, listing)
    rows = {(r.source_file, r.ride_id): r for r in trips.collect()}
    assert len(rows) == 4
    a = rows[("202401-tripdata-00000.csv", "a1")]
    assert a.start_station_name == 'Alpha "Old" Yard' and a.start_lat == 40.7
    b = rows[("202401-tripdata-00001.csv", "a2")]
    assert (b.member_casual, b.end_station_id, b.started_at.microsecond) == ("casual", "200", 250000)
    first = [r.line_no for r in trips.where("source_file = '202401-tripdata-00000.csv'").orderBy("line_no").collect()]
    assert [rows[("202401-tripdata-00000.csv", i)].line_no for i in ("a1", "a2")] == first
    build = TripBuild(trips, listing)
    assert build.fact.count() == 4


def test_missing_value_tokens(spark, scratch):
    root = os.path.join(scratch, "tokens")
    os.makedirs(root)
    row = list(ROW_A)
    row[4], row[5], row[12] = "NA", "NULL", "n/a"
    with open(os.path.join(root, "202401-tripdata-00000.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + _line(row) + "\n")
    listing = landing_listing(spark, root)
    plain = read_trip_csv(spark, root, listing).first()
    assert (plain.start_station_name, plain.member_casual) == ("NA", "n/a")
    nulled = read_trip_csv(spark, root, listing, missing_tokens=MISSING_VALUE_TOKENS).first()
    assert (nulled.start_station_name, nulled.start_station_id, nulled.member_casual) == (None, None, None)


def test_records_keep_quoted_text_as_it_is():
    text = '\ufeffa,b\r\n"x, ""y""\r\n\r\nz",\\n\r\n  \r\n\r\nlast'
    assert list(csv_records(text)) == [["a", "b"], ['x, "y"\r\n\r\nz', "\\n"], ["last"]]


def test_from_a_folder_of_files_to_the_star_schema(spark, scratch):
    root, out = os.path.join(scratch, "new files"), os.path.join(scratch, "star")
    os.makedirs(root)
    odd = list(ROW_A)
    odd[0], odd[4], odd[5], odd[8] = "a3", '"Quay, ""Old""\nGate"', "300", "40.8"
    files = {"202401 trips (1)+100%.csv": [ROW_A, odd], "202402-trips.csv": [ROW_B], "202403-empty.csv": []}
    for name, rows in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join([HEADER, *map(_line, rows)]) + "\n")
    trips = {r.ride_id: r for r in jobs.star_from_csv_folder(spark, root, out).collect()}
    assert {k: r.start_station_id for k, r in trips.items()} == {"a1": "100", "a2": "100", "a3": "300"}
    written = {name: df.collect() for name, df in read_star_files(spark, out).items()}
    assert {r.station_id: r.station_name for r in written["stations"]}["300"] == 'Quay, "Old"\nGate'
    assert {r.member_casual: r.member_type_id for r in written["members"]} == {"member": 0, "casual": 1}
    assert len(written["rideable"]) == 2 and len(written["trips"]) == 3

    with open(os.path.join(root, "202404-again.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + _line(ROW_A) + "\n")
    with pytest.raises(DuplicateRideIdError):
        jobs.star_from_csv_folder(spark, root, out)
    assert read_star_files(spark, out)["trips"].count() == 3


def test_folder_reader_keeps_records_as_the_text_reader_does(spark, scratch):
    """Invented files with odd layouts, read from a folder by Spark and from a table of texts."""
    root = os.path.join(scratch, "odd [files]")
    os.makedirs(os.path.join(root, "below", "deeper"))
    odd, short = list(ROW_A), ROW_B[:9]
    odd[4], odd[5], odd[12] = '"Line one\r\n\r\nline ""two"", \\n"', " 300 ", "NA"
    order = [*reversed(RAW_COLUMNS), "extra"]
    texts = {
        "a {1}.csv": "\r\n".join([HEADER, _line(odd), "", "   ", _line(ROW_B), _line(short), _line(ROW_A) + ",more,more"]),
        "b*.csv": "﻿" + ",".join(f'"{c}"' for c in order) + "\n" + _line(_reordered(ROW_B, order)) + "\n\t\n",
        "c.csv": HEADER, "d.csv": "x,y\n1,2\n", "below/deeper/e.csv": HEADER + "\n" + _line(ROW_A) + "\n", "f.csv": "",
    }
    for name, text in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    files = spark.createDataFrame(list(texts.items()), "file_path string, content string")
    listing = landing_listing(spark, root)
    same = ["file_path", "file_name", "size_bytes", "header"]
    assert sorted(listing.select(same).collect()) == sorted(text_listing(files).select(same).collect())
    assert listing.where("modified_at IS NULL").count() == 0
    got = read_trip_csv(spark, root, listing, missing_tokens=MISSING_VALUE_TOKENS)
    want = parse_accepted(files, text_listing(files), missing_tokens=MISSING_VALUE_TOKENS)
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    by_place = [sorted(df.collect(), key=lambda r: (r.source_file, r.line_no)) for df in (got, want)]
    assert [r[:-1] for r in by_place[0]] == [r[:-1] for r in by_place[1]] and len(by_place[0]) == 5


def test_registered_jobs_over_a_table_of_files(spark, small_folder, scratch):
    files = {r.file_path: r.content for r in spark.read.parquet(f"{small_folder}/trip_csv_files.parquet").collect()}
    good = {p: t for p, t in files.items() if "/" not in p and p.endswith(".csv") and t
            and set(RAW_COLUMNS) <= set(next(csv_records(t)))}
    records = jobs.csv_trip_scan(spark, small_folder)
    assert records.count() == sum(len(list(csv_records(t))) - 1 for t in good.values())
    fact = jobs.csv_folder_star_etl(spark, small_folder, scratch)
    ids = [r.ride_id for r in fact.select("ride_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {r.ride_id for r in records.select("ride_id").collect()}
    listed = {r.file_path: r for r in spark.read.parquet(f"{scratch}/files").collect()}
    assert {p for p, r in listed.items() if r.accepted} == set(good) and set(listed) == set(files)
    assert all(r.missing or "/" in p or not p.endswith(".csv") for p, r in listed.items() if not r.accepted)
