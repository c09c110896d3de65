"""Components of chains, stars, cycles and empty link tables."""

import random

from tripyard.operators.components import connected_components


def union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5, n) for n in range(6, 60)] + [(70, 71), (71, 72), (72, 70)]
    links += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)]
    links += [(None, 3), (4, None), (9, 9), (800, 800), (5, 6)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == union_find(links)


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_a_long_chain_of_shared_names_and_positions_is_one_station(spark):
    from tripyard.plans.station_audit import station_alias_groups
    rows = [(f"{n:04d}", f"name {n // 2}", float((n + 1) // 2), 0.0) for n in range(200)] + [("x", None, None, None)]
    stations = spark.createDataFrame(rows, "station_id string, station_name string, lat double, lng double")
    got = {r.station_id: (r.group_id, r.group_size) for r in
           station_alias_groups(stations, stations.limit(0)).collect()}
    assert got.pop("x") == ("x", 1)
    assert set(got.values()) == {("0000", 200)}
