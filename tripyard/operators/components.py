"""Connected components of a link table, in few rounds whatever the length of its chains."""

from pyspark.sql import DataFrame, functions as F

from tripyard.operators.lookup import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _pull_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    return (both.join(least, F.col("a") == F.col("u")).where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _pull_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(least.withColumnRenamed("a", "u"), F.col("a") == F.col("u")).where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per linked node; a component is named by its smallest node.

    Links have no direction; nulls and links of a node to itself are ignored. The
    links are rewired towards the smallest node in reach until every one of them
    points at the root of its component, which takes a number of rounds that
    grows with the logarithm of the longest chain. A node with very many links
    is only ever aggregated and joined, never collected.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        edges = materialize(_pull_smaller(_pull_larger(edges)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
