"""Labelled training rows: a bounded sample, without the rows held out for evaluation."""

from pyspark.sql import Column, DataFrame, functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of the ID as text; never used to learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int) -> DataFrame:
    """(doc_id, text, label) of about ``rows_per_class`` labelled documents of each class at most.

    Rows are chosen by a hash of their ID, so the same table gives the same
    sample. Null labels and IDs are ignored; an ID labelled twice counts once, as 1 if
    any of its labels is.
    """
    usable = (labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(F.col(label_col).cast("int")).alias("label")))
    counts = {r.label: r.n for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*(F.when(F.col("label") == k, rows_per_class / n) for k, n in counts.items()), F.lit(0.0))
    # at most about 2 * rows_per_class narrow rows, whatever the size of the table
    return docs.join(F.broadcast(usable.where(draw < share)), "doc_id")
