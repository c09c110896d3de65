"""Scalar expressions: station IDs, rounding, calendar fields, durations, ratios."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.functions import (
    normalize_station_id, round_coordinate, safe_ratio, trip_duration_minutes, valid_duration,
    weekday_name, weekday_number, start_hour,
)

ONE_PASS = [
    (" 5905.0 ", "5905"), ("5905.00", "5905"), ("5905__", "5905"), ("5905.0_", "5905"),
    ("5905.10", "5905.10"), ("JC013", "JC013"), ("-1", "-1"), ("NONE", "NONE"),
    ("12_.0", "12_"), ("\t12", "12"), ("12 ", "12"), ("4349.50.00", "4349.50"),
    ("nan", None), ("None", None), ("", None), ("__", None), ("  ", None), (None, None),
]


def test_normalize_one_pass(spark):
    df = spark.createDataFrame([(a,) for a, _ in ONE_PASS], "raw string")
    got = [r.out for r in df.select(normalize_station_id("raw").alias("out")).collect()]
    assert got == [b for _, b in ONE_PASS]


def test_normalize_is_not_idempotent(spark):
    df = spark.createDataFrame([("12_.0",)], "raw string")
    assert df.select(normalize_station_id("raw", passes=2).alias("o")).first().o == "12"


def test_round_coordinate_matches_numpy_half_even(spark):
    values = [round(40.0 + k / 20000, 6) for k in range(1, 2001, 2)] + [-73.98765, 40.71004999, 1.00005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_coordinate("x").alias("r")).collect()]
    assert got == [float(np.round(v, 4)) for v in values]


DURATIONS = [
    ("2024-01-01 00:00:00.9", "2024-01-01 00:01:00.1", 1.0),
    ("2024-03-10 01:50:00.9", "2024-03-10 02:10:00.1", 20.0),
    ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80.0),
    ("2024-11-03 00:50:00", "2024-11-03 02:10:00", 80.0),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b, _ in DURATIONS]
        df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
        got = [r.m for r in df.select(trip_duration_minutes("s", "e").alias("m")).collect()]
        assert got == [m for _, _, m in DURATIONS]
        cal = df.select(start_hour("s").alias("h"), weekday_name("s").alias("w"),
                        weekday_number("s").alias("n")).collect()
        assert [(r.h, r.w, r.n) for r in cal] == [(0, "Monday", 1), (1, "Sunday", 7), (1, "Sunday", 7),
                                                  (0, "Sunday", 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_valid_duration_bounds_kept(spark):
    df = spark.createDataFrame([(0.99,), (1.0,), (1440.0,), (1440.02,), (None,), (-2.0,)], "m double")
    assert [r.v for r in df.select(valid_duration(F.col("m")).alias("v")).collect()] == \
        [None, 1.0, 1440.0, None, None, None]


def test_safe_ratio_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (0, 0)], "a long, b long")
    assert [r.r for r in df.select(safe_ratio("a", "b").alias("r")).collect()] == [0.0, 0.25, 0.0]


def _normalize_once(value):
    """The normalization rule stated directly in Python."""
    if value is None:
        return None
    out = value.strip()
    while out.endswith("_"):
        out = out[:-1]
    head, dot, zeros = out.rpartition(".")
    if dot and zeros and set(zeros) == {"0"}:
        out = head
    return None if out in ("nan", "None", "") else out


def test_normalize_matches_the_rule_on_random_text(spark):
    import random
    rng = random.Random(7)
    alphabet = ["1", "2", ".", "0", "_", " ", "\t", " ", "　", "n", "a", "N", "o", "e", "x"]
    values = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(20000)}
    values |= {"nan", "None", " nan ", "12_.0", "12.0_", "12._", "12.0.0", None}
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = {r.raw: r.out for r in df.select("raw", normalize_station_id("raw").alias("out")).collect()}
    assert got == {v: _normalize_once(v) for v in values}
