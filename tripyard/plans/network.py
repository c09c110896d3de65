"""The route network as a graph: how much it depends on each station."""

from pyspark.sql import DataFrame, functions as F

from tripyard.operators import materialize, sized_broadcast


def station_importance(routes: DataFrame, follow: float = 0.85, precision: float = 1e-6, most_rounds: int = 400) -> DataFrame:
    """The share of moves that end at each station when a rider moves on for ever.

    With probability ``follow`` the rider takes a route from the present station, in proportion to its
    ``rides``, otherwise, or where no route leaves, any station alike. Shares are passed along the routes until none
    of them changes by more than ``precision`` of itself in a round. They add up to 1.
    """
    edges = materialize(routes.select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"), "rides"))
    leaving = edges.groupBy("src").agg(F.sum("rides").alias("total"))
    steps = materialize(edges.join(leaving, "src").select("src", "dst", (F.col("rides") / F.col("total")).alias("part")))
    stations = materialize(edges.select(F.explode(F.array("src", "dst")).alias("station_id")).distinct()
                           .join(leaving.select(F.col("src").alias("station_id"), F.lit(1).alias("leads_on")), "station_id", "left"))
    n = stations.count()
    share = stations.select("station_id", "leads_on", F.lit(1.0 / max(n, 1)).alias("importance"))
    for _ in range(most_rounds if n else 0):
        before = share
        for _ in range(3):  # rounds in one job
            passed = (steps.join(sized_broadcast(share.select(F.col("station_id").alias("src"), "importance"), rows=n), "src")
                      .groupBy(F.col("dst").alias("station_id")).agg(F.sum(F.col("part") * F.col("importance")).alias("got")))
            stuck = share.agg(F.coalesce(F.sum(F.when(F.col("leads_on").isNull(), F.col("importance"))), F.lit(0.0)).alias("stuck"))
            share = (stations.join(passed, "station_id", "left").join(F.broadcast(stuck))  # one row
                     .select("station_id", "leads_on", (F.lit((1 - follow) / n) + follow * (
                         F.coalesce("got", F.lit(0.0)) + F.col("stuck") / n)).alias("importance")))
        share = materialize(share)
        moved = share.join(before.select("station_id", F.col("importance").alias("was")), "station_id").agg(
            F.max(F.abs(F.col("importance") / F.col("was") - 1))).first()[0]
        if moved <= precision:
            break
    return share.select("station_id", "importance")
