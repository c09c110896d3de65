"""Stored measures, names over time, similar names, nearest stations, network and fleet against brute force on invented rows."""

import datetime as dt
import random
import statistics

from collections import Counter, defaultdict
from itertools import permutations
from math import asin, cos, radians, sin, sqrt

import numpy as np

from pyspark.sql import functions as F

from tripyard.plans.daily_measures import DailyMeasures, day_results, window_measures
from tripyard.plans.fleet import bikes_in_use_peak
from tripyard.plans.nearest import nearest_stations
from tripyard.plans.network import station_importance
from tripyard.plans.rebalancing import overnight_rebalancing_plan
from tripyard.plans.station_names import name_periods, names_by_day, similar_names, with_names_of_the_day
from tripyard.sources.snapshots import SnapshotWarehouse

DAY = dt.datetime(2024, 2, 20)


def invented_trips(spark, rng, n):
    rows = []
    for k in range(n):
        start = DAY + dt.timedelta(seconds=rng.randrange(40 * 86400))
        end = start + dt.timedelta(seconds=rng.choice([-5, 30, 60, 600, 1700, 86400, 90000]), milliseconds=rng.randrange(1000))
        rows.append((rng.choice([None, start, start, start]), rng.choice([None, end, end]), rng.choice(["member", "casual", None]),
                     rng.choice([None, " 1 ", "1", "2_", "nan"] + [str(n) for n in range(50)]), f"f{k % 7}"))
    schema = "started_at timestamp_ntz, ended_at timestamp_ntz, member_casual string, start_station_id string, source_file string"
    return rows, spark.createDataFrame(rows, schema)


def test_trailing_measures_match_brute_force_after_late_files(spark, scratch):
    rows, trips = invented_trips(spark, random.Random(1), 900)
    files = spark.createDataFrame([(f"f{k}", DAY) for k in range(7)], "source_file string, modified_at timestamp_ntz")
    store = DailyMeasures(SnapshotWarehouse(spark, scratch))
    early = F.col("source_file") < "f5"
    store.refresh(trips.where(early), files.where(early))
    late = {r[0].date() for r in rows if r[0] and r[4] >= "f5"}
    assert store.refresh(trips, files) == sorted(late)
    assert store.refresh(trips, files) == []
    got = {r.as_of_date: r for r in window_measures(store.days()).collect()}
    assert set(got) == {r[0].date() for r in rows if r[0]}
    for day, r in got.items():
        inside = [t for t in rows if t[0] and 0 <= (day - t[0].date()).days < 28]
        spans = [(t[1].replace(microsecond=0) - t[0].replace(microsecond=0)).total_seconds() for t in inside if t[1]]
        spans = [s / 60 for s in spans if 60 <= s <= 86400]
        ids = {t[3].strip().rstrip("_") for t in inside if t[3] and t[3] != "nan"}
        assert (r.rides, r.stations) == (len(inside), len(ids))
        assert abs(r.member_share - sum(t[2] == "member" for t in inside) / len(inside)) < 1e-12
        assert spans or r.avg_duration_min is None and r.median_duration_min is None
        if spans:
            assert abs(r.avg_duration_min - statistics.fmean(spans)) < 1e-9
            assert sum(s <= r.median_duration_min for s in spans) >= 0.49 * len(spans) <= sum(s >= r.median_duration_min for s in spans)
    gone = store.refresh(trips.where(early), files.where(early))
    assert gone == sorted(late)
    same = [c for c in day_results(trips).columns if c not in ("stations", "durations")]
    assert sorted(store.days().select(same).collect()) == sorted(day_results(trips.where(early)).select(same).collect())


def test_trips_show_the_names_of_their_day(spark):
    rng, rows = random.Random(2), []
    for k in range(400):
        day = rng.choice([None, *(DAY + dt.timedelta(days=rng.randrange(30), hours=5) for _ in range(9))])
        end = [v for _ in "se" for v in (rng.choice([None, "1", "2 ", "3.0_", "-1"]), rng.choice([None, "", "  ", "A", " A ", "B", "b"]))]
        rows.append((f"r{k}", day, *end))
    schema = ("ride_id string, started_at timestamp_ntz, start_station_id string, start_station_name string, "
              "end_station_id string, end_station_name string")
    kept, ids = spark.createDataFrame(rows, schema), {"1": "1", "2 ": "2", "3.0_": "3"}
    named = defaultdict(Counter)
    for _, at, *end in rows:
        for raw, name in (end[:2], end[2:]):
            if at and raw in ids and (name or "").strip():
                named[ids[raw], at.date()][name.strip()] += 1

    def name_on(station, at):
        days = sorted(d for s, d in named if s == station) if at else []
        if not days:
            return None
        day = max((d for d in days if d <= at.date()), default=days[0])
        return min(named[station, day].items(), key=lambda kv: (-kv[1], kv[0]))[0]

    fact = [(f"t{k}", rng.choice([None, DAY + dt.timedelta(days=rng.randrange(-5, 40))]), rng.choice(["1", "2", "-1"]),
             rng.choice(["3", "9"])) for k in range(300)]
    periods = name_periods(names_by_day(kept))
    got = with_names_of_the_day(spark.createDataFrame(
        fact, "ride_id string, started_at timestamp_ntz, start_station_id string, end_station_id string"), periods).collect()
    assert len(got) == len(fact)
    want = {r: (name_on(s, at), name_on(e, at)) for r, at, s, e in fact}
    assert {r.ride_id: (r.start_station_name, r.end_station_name) for r in got} == want


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_miss_no_pair(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("abé 1") for _ in range(rng.randrange(8))) for _ in range(150)}
    names |= {"E 12 St & Yarrow Pl", "E 12 St & Yarow Pl", "E 21 St & Yarrow Pl", "12 St & Yarrow Pl", "E 12 St & Yarrow Pl  "}
    history = [(str(k % 60), n, k + 1) for k, n in enumerate(sorted(names))] + [("x", "", 5), ("x", "a", 5)]
    table = spark.createDataFrame(history, "station_id string, station_name string, endpoints long")
    ends, holders = Counter(), defaultdict(set)
    for station, name, n in history:
        ends[name] += n
        holders[name].add(station)
    want = {(a, b, edit_distance(a, b), ends[a], ends[b], bool(holders[a] & holders[b])) for a in ends for b in ends if a < b
            and edit_distance(a, b) <= 2 and [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()]}
    got = [tuple(r) for r in similar_names(table).collect()]
    assert set(got) == want and len(got) == len(want)


def km(a, b):
    (p, q), (r, s) = ([radians(v) for v in x] for x in (a, b))
    return 2 * 6371 * asin(min(1.0, sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2)))


def test_nearest_station_is_found_at_any_distance(spark):
    rng = random.Random(4)
    stations = [(f"s{k}", 40 + rng.random() / 5, -74 + rng.random() / 5) for k in range(60)]
    stations += [("b", *stations[0][1:]), ("far", -89.9, 10.0), ("line", 0.0, 179.99), ("off", 91.0, 0.0), ("none", None, 1.0)]
    points = [(40 + rng.random() / 5, -74 + rng.random() / 5) for _ in range(200)] + [
        stations[0][1:], (0.0, -179.99), (-90.0, -170.0), (89.0, 5.0), (20.0, 60.0), (95.0, 0.0), (None, 0.0)]
    got = nearest_stations(spark.createDataFrame(points, "lat double, lng double"),
                           spark.createDataFrame(stations, "station_id string, lat double, lng double")).collect()
    assert len(got) == len(points) - 2
    good = [s for s in stations if s[1] is not None and abs(s[1]) <= 90]
    for r in got:
        away = {s[0]: km((r.lat, r.lng), s[1:]) for s in good}
        least = min(away.values())
        assert r.station_id == min(s for s, d in away.items() if d <= least + 1e-6) and abs(r.distance_km - away[r.station_id]) < 1e-6


def test_importance_solves_the_balance_of_moves(spark):
    rng = random.Random(5)
    routes = {(rng.randrange(25), rng.randrange(30)): rng.randrange(1, 90) for _ in range(120)}
    got = {int(r.station_id): r.importance for r in station_importance(spark.createDataFrame(
        [(str(a), str(b), n) for (a, b), n in routes.items()], "start_station_id string, end_station_id string, rides long")).collect()}
    at = {s: k for k, s in enumerate(sorted({s for route in routes for s in route}))}
    moves = np.zeros((len(at), len(at)))
    for (a, b), n in routes.items():
        moves[at[b], at[a]] = n
    total = moves.sum(axis=0)
    moves = np.where(total > 0, 0.85 * moves / np.maximum(total, 1) + 0.15 / len(at), 1 / len(at))
    want = np.linalg.solve(np.vstack([(moves - np.eye(len(at)))[:-1], np.ones(len(at))]), np.eye(len(at))[-1])
    assert set(got) == set(at) and all(abs(got[s] / want[k] - 1) < 1e-5 for s, k in at.items())
    assert station_importance(spark.createDataFrame([], "start_station_id string, end_station_id string, rides long")).count() == 0


def test_bikes_in_use_match_a_count_at_every_moment(spark):
    rng, rows = random.Random(6), []
    for _ in range(300):
        start = DAY + dt.timedelta(minutes=rng.randrange(3 * 1440))
        rows.append((rng.choice(["a", None]), start, start + dt.timedelta(minutes=rng.choice([5, 60, 600, 1440])), rng.choice([None, 1.0, 1.0])))
    rows.append(("a", DAY + dt.timedelta(hours=23), DAY + dt.timedelta(days=1), 60.0))
    want = {}
    for kind in ("a", None):
        for day in (DAY + dt.timedelta(days=n) for n in range(5)):
            own = [(s, e) for k, s, e, m in rows if k == kind and m]
            moments = sorted({day} | {s for s, _ in own if s.date() == day.date()})
            out = [(-sum(s <= at < e for s, e in own), at) for at in moments]
            if min(out)[0]:
                want[day.date(), kind] = (-min(out)[0], min(out)[1])
    got = bikes_in_use_peak(spark.createDataFrame(
        rows, "rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, trip_duration_min double")).collect()
    assert {(r.use_date, r.rideable_type): (r.peak_bikes, r.peak_at) for r in got} == want


def test_rebalancing_moves_all_bikes_over_the_least_distance(spark):
    rng, rows, places = random.Random(12), [], {str(n): (40 + n * n % 7 / 50, -74 + n * 3 % 11 / 40) for n in range(8)}
    for day in range(25):
        for station in rng.sample(range(10), 7):  # stations 8 and 9 have no position
            rows.append((str(station), (DAY + dt.timedelta(days=day)).date(), rng.choice([-2, -1, 0, 1, 2])))
    stations = [(s, *p) for s, p in places.items()] + [("8", None, -74.0), ("9", 95.0, -74.0)]
    got = defaultdict(list)
    for r in overnight_rebalancing_plan(spark.createDataFrame(rows, "station_id string, flow_date date, net long"),
                                        spark.createDataFrame(stations, "station_id string, lat double, lng double")).collect():
        assert r.bikes >= 1
        got[r.flow_date].append(r)
    for day in {r[1] for r in rows}:
        net = {s: n for s, d, n in rows if d == day and s in places}
        gives, gets = ([s for s, n in net.items() for _ in range(n * sign)] for sign in (1, -1))
        few, many = sorted((gives, gets), key=len)
        least = min(sum(km(places[a], places[b]) for a, b in zip(few, order)) for order in permutations(many, len(few)))
        assert sum(r.bikes for r in got[day]) == len(few)
        assert abs(sum(r.bikes * r.distance_km for r in got[day]) - least) < 1e-6
        for station, n in net.items():
            given = sum(r.bikes for r in got[day] if r.from_station_id == station)
            taken = sum(r.bikes for r in got[day] if r.to_station_id == station)
            assert given <= max(n, 0) and taken <= max(-n, 0)
