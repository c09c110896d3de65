"""Merkle trees over datasets: one tree per group of rows, and one over the groups' roots.

Sixteen consecutive nodes make their parent. Conditional aggregates spread the children
of each parent into one column per slot; hashing all slots gives the parent, and
leaving out a child's own slot gives its siblings. So a tree of any size is a few
aggregations and joins, each a sixteenth as large as the one before.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripyard.llm.tables import written
from tripyard.operators import sized_broadcast

FANOUT = 16
_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    def field(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def in_order(rows: DataFrame, *by: str) -> DataFrame:
    """The rows with ``place``: 0, 1, 2, ... in the order of these columns (nulls first, text by its bytes).

    Rows are sorted in ranges, numbered within each, and shifted by the sizes of
    the ranges before, so no task sees more than its range.
    """
    laid = written(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("place", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("place", 33)  # the upper bits number the range, the lower 33 the row in it
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (laid.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
              .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    return (laid.withColumn("part", part).join(F.broadcast(before), "part")  # one row per range
            .withColumn("place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "before"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the given nodes (tree, place, size, digest) to one root for each."""
    levels, widest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        slot = F.col("place") % FANOUT
        runs = (levels[-1].groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                .agg(F.max("size").alias("children"),
                     *(F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_SLOTS))))
        # a tree that has come down to one node waits for the others unchanged
        levels.append(written(runs.select(
            "tree", "place", F.ceil(F.col("children") / FANOUT).alias("size"), "children", *_SLOTS,
            F.when(F.col("children") == 1, F.col("slot_0")).otherwise(F.sha2(F.concat_ws("", *_SLOTS), 256))
            .alias("digest")), "merkle-level"))
        widest = -(-widest // FANOUT)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with the columns of ``tops`` (tree, siblings, ...), siblings added level by level."""
    carried = [c for c in tops.columns if c not in ("tree", "siblings")]
    above = levels[-1].join(tops, "tree")
    for nodes in reversed(levels[:-1]):
        parents = above.select("tree", F.col("place").alias("_run"), F.col("children").alias("_children"),
                               "siblings", *carried, *(F.col(s).alias(f"_{s}") for s in _SLOTS))
        slot = F.col("place") % FANOUT
        beside = F.struct(
            F.concat_ws("", *(F.when(slot > k, F.col(f"_{s}")) for k, s in enumerate(_SLOTS))).alias("before"),
            F.concat_ws("", *(F.when(slot < k, F.col(f"_{s}")) for k, s in enumerate(_SLOTS))).alias("after"))
        above = (nodes.withColumn("_run", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "_run"])
                 .withColumn("siblings", F.when(F.col("_children") == 1, F.col("siblings"))
                             .otherwise(F.concat(F.array(beside), "siblings")))
                 .drop("_run", "_children", *(f"_{s}" for s in _SLOTS)))
    return above


def merkle_proofs(leaves: DataFrame, group_col: str = "source", order_col: str = "doc_id",
                  leaf_col: str = "leaf") -> DataFrame:
    """Every leaf with ``subroot``, ``root`` and ``siblings``, its proof.

    Leaves of a group are ordered by ``order_col``, groups by name; nulls come first
    and form a group of their own. Rows that repeat an ID are leaves of their own,
    ordered by digest. ``siblings`` lists, from the leaf up, the digests before
    and after the node under its parent. Other columns are kept, except that
    columns named like the three new ones are replaced. Give only narrow columns: each leaf is shuffled twice. An
    empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    rows = leaves.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(group_col).alias("group"),
                         F.col(order_col).alias("order"), F.col(leaf_col).alias("digest"))
    placed = in_order(rows, "group", "order", "digest")
    groups = written(in_order(placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")), "group")
                     .withColumnRenamed("place", "tree").withColumnRenamed("group", "name"), "merkle-groups")
    nodes = written(placed.join(sized_broadcast(groups), F.col("group").eqNullSafe(F.col("name")))
                    .select("tree", (F.col("place") - F.col("first")).alias("place"), "size", "digest", "row"),
                    "merkle-leaves")
    trees = _grow(nodes)
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"),
                                "digest")
    crown = _grow(subroots)
    whole = crown[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("siblings"))
    tops = _descend(crown, whole).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")
    return _descend(trees, tops).select("row.*", "subroot", "root", "siblings")


def proof_digest(siblings: Column | str = "siblings") -> Column:
    """One digest of a whole proof: its siblings from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(siblings, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded_root(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that a leaf gives together with its siblings; any change of the row gives another one."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
