"""Exact duplicates of whole texts, with very frequent texts taken out of the shuffle."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tripyard.llm.tables import read_documents, texts, written

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text_col), F.lit("")), LETTERS, LETTERS.lower()), 256)


def _frequent_in_task(counters: int):
    """Misra-Gries: at most ``counters`` digests survive, each undercounted by rows / (counters + 1) at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            kept.update(batch.column(0).to_pylist())
            if len(kept) > counters:  # subtract the same amount from all, enough to free the surplus counters
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = Counter({k: v - cut for k, v in kept.items() if v > cut})
        yield pa.RecordBatch.from_pydict({"digest": pa.array(kept.keys(), pa.string()),
                                          "seen": pa.array(kept.values(), pa.int64())})
    return run


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """(digest, keep_id, group_size) of every digest in more than 2 / (counters + 1) of the rows.

    Candidates come from the tasks' summaries; a second, exact count over their
    rows gives the figures returned. There are never more than ``counters + 1``
    candidates, because their undercounts add up to no more than all rows.
    """
    least = digests.count() / (counters + 1)
    candidates = (digests.select("digest").mapInArrow(_frequent_in_task(counters), "digest string, seen long")
                  .groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= max(least, 2))
                  .select("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = 1000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; a null text equals an
    empty one. The row with the largest ID of a group stays. Rows that repeat an
    ID and its text are rows of the group like any other: all of them carry
    ``kept`` when their ID is the one that stays. A null ID stays only in a group
    without any other ID. An empty table gives an empty result.

    Digests of frequent texts, at most ``counters + 1`` of them, are answered from
    a broadcast table; only the rest is shuffled, so no task gets a large group.
    """
    docs = texts(documents, id_col, text_col)
    digests = written(docs.select("doc_id", text_digest("text").alias("digest")), "text-digests")
    frequent = written(frequent_digests(digests, counters), "frequent-digests")
    group = Window.partitionBy("digest")
    rare = (digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
            .select("doc_id", F.max("doc_id").over(group).alias("keep_id"),
                    F.count("*").over(group).alias("group_size"), "digest"))
    hot = digests.join(F.broadcast(frequent), "digest").select("doc_id", "keep_id", "group_size", "digest")
    return rare.unionByName(hot).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without copies; of rows that repeat an ID and its text one stays."""
    kept = exact_duplicates(documents).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest")).distinct()
    marked = documents.withColumn("_digest", text_digest("text"))
    same = marked["doc_id"].eqNullSafe(kept["_kept_id"]) & (marked["_digest"] == kept["_kept_digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents of a folder."""
    return exact_duplicates(read_documents(spark, folder))
