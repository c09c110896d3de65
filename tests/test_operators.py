"""Generic operators against brute-force answers on small invented tables with ties and nulls."""

from pyspark.sql import functions as F

from tripyard.operators import dense_rank_by, first_per_key, last_value_per_key, rank_by, top_ranked

ROWS = [("a", 5, 1), ("a", 5, 2), ("a", 3, 3), ("b", 7, 4), ("b", None, 5), (None, 1, 6), (None, 9, 7), ("c", 2, 8)]


def _df(spark):
    return spark.createDataFrame(ROWS, "g string, v int, pos int")


def test_first_and_last_per_key(spark):
    df = _df(spark)
    first = {r.g: r.v for r in first_per_key(df, ["g"], F.col("pos")).collect()}
    assert first == {"a": 5, "b": 7, None: 1, "c": 2}
    last = {r.g: r.v for r in last_value_per_key(df, ["g"], "v", F.col("pos")).collect()}
    assert last == {"a": 3, "b": None, None: 9, "c": 2}


def test_ranks_match_brute_force(spark):
    df = _df(spark).where(F.col("v").isNotNull())
    values = [r[1] for r in ROWS if r[1] is not None]
    dense = {r.pos: r.d for r in dense_rank_by(df, "v", "d").collect()}
    assert dense == {pos: 1 + len({x for x in values if x > v}) for _, v, pos in ROWS if v is not None}
    plain = {r.pos: r.r for r in rank_by(df, "v", "r", descending=False).collect()}
    assert plain == {pos: 1 + sum(1 for x in values if x < v) for _, v, pos in ROWS if v is not None}
    grouped = {r.pos: r.r for r in rank_by(df, "v", "r", partition_by=["g"]).collect()}
    for g, v, pos in ROWS:
        if v is not None:
            peers = [x for h, x, _ in ROWS if h == g and x is not None]
            assert grouped[pos] == 1 + sum(1 for x in peers if x > v)
    top = sorted(r.pos for r in top_ranked(df, "v", "r", 2).collect())
    assert top == [4, 7]
