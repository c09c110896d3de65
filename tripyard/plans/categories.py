"""Category dimensions: rider types and bike types numbered in order of first appearance."""

from pyspark.sql import DataFrame, Window, functions as F

from tripyard.operators import order_key, sized_broadcast

# Dimension name -> (raw column, label column, code column) of its table.
CATEGORY_DIMENSIONS = {
    "members": ("member_casual", "member_casual", "member_type_id"),
    "rideable": ("rideable_type", "rideable_type", "ride_type_id"),
}


def category_dimension(rows: DataFrame, file_col: str = "source_file", line_col: str = "line_no") -> DataFrame:
    """``(dimension, label, code)``: each distinct non-null label gets 0, 1, 2, ... by its first row.

    Labels compare exactly; the input order is file, then line. The rows are
    read once: both category columns are stacked, the first line per label and
    file is a hash aggregate combined on the map side, and the first (file,
    line) per label is then taken over labels x files only. Numbering runs over
    the few distinct labels of each dimension.
    """
    stacked = rows.select(F.col(file_col).alias("_file"), F.col(line_col).alias("_line"), F.inline(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(raw).alias("label"))
        for dim, (raw, _, _) in CATEGORY_DIMENSIONS.items()
    ])))
    per_file = (stacked.where(F.col("label").isNotNull())
                .groupBy("dimension", "label", "_file").agg(F.min("_line").alias("_line")))
    firsts = per_file.groupBy("dimension", "label").agg(F.min(order_key("_file", "_line")).alias("first_pos"))
    w = Window.partitionBy("dimension").orderBy("first_pos")
    return firsts.select("dimension", "label", (F.row_number().over(w) - 1).cast("int").alias("code"))


def dimension_table(categories: DataFrame, dimension: str) -> DataFrame:
    """One dimension in warehouse layout, e.g. ``members(member_casual, member_type_id)``."""
    _, label_col, code_col = CATEGORY_DIMENSIONS[dimension]
    return (categories.where(F.col("dimension") == dimension)
            .select(F.col("label").alias(label_col), F.col("code").cast("int").alias(code_col)))


def encode_categories(rows: DataFrame, categories: DataFrame, categories_rows: int | None = None) -> DataFrame:
    """Add ``rideable_type_id`` and ``member_type_id`` by exact label; null or unknown labels give null.

    ``categories`` has one row per label and is broadcast behind a size check,
    so the trip rows are not shuffled.
    """
    out = rows
    for dim, raw, code_name in (("rideable", "rideable_type", "rideable_type_id"),
                                ("members", "member_casual", "member_type_id")):
        codes = sized_broadcast(categories.where(F.col("dimension") == dim)
                                .select(F.col("label").alias(f"_{dim}_label"),
                                        F.col("code").alias(code_name)), rows=categories_rows)
        out = out.join(codes, out[raw] == codes[f"_{dim}_label"], "left").drop(f"_{dim}_label")
    return out


def merge_category_codes(existing: DataFrame, categories: DataFrame) -> DataFrame:
    """Extend existing ``(dimension, label, code)`` tables with labels seen since.

    Existing codes are kept. A new label (exact text) is numbered from one above
    the dimension's largest existing code (0 when none), in order of first
    appearance, which is the order of its code in ``categories``. Merging the
    output again adds nothing.
    """
    fresh = categories.join(existing.select("dimension", "label"), ["dimension", "label"], "left_anti")
    base = existing.groupBy("dimension").agg((F.max("code") + 1).alias("_base"))
    w = Window.partitionBy("dimension").orderBy("code")
    numbered = (fresh.join(base, "dimension", "left")
                .select("dimension", "label",
                        (F.coalesce(F.col("_base"), F.lit(0)) + F.row_number().over(w) - 1)
                        .cast("int").alias("code")))
    return existing.select("dimension", "label", F.col("code").cast("int")).unionByName(numbered)


def stack_dimensions(members: DataFrame, rideable: DataFrame) -> DataFrame:
    """Warehouse code tables as one ``(dimension, label, code)`` table."""
    m_raw, m_label, m_code = CATEGORY_DIMENSIONS["members"]
    r_raw, r_label, r_code = CATEGORY_DIMENSIONS["rideable"]
    return (members.select(F.lit("members").alias("dimension"), F.col(m_label).alias("label"),
                           F.col(m_code).cast("int").alias("code"))
            .unionByName(rideable.select(F.lit("rideable").alias("dimension"),
                                         F.col(r_label).alias("label"),
                                         F.col(r_code).cast("int").alias("code"))))
