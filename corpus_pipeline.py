"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, folder), works on all documents its predecessor
kept and returns documents again; the last one returns where each document goes.
``run`` writes every stage's result to the cluster's shared folder and reads it
back, so a stage never repeats the work of the ones before it.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.exact_dedup import drop_exact_duplicates
from tripyard.llm.near_dedup import drop_near_duplicates
from tripyard.llm.packing import pack_documents
from tripyard.llm.quality_classifier import keep_good_texts
from tripyard.llm.substring_dedup import remove_repeated_passages
from tripyard.llm.tables import read_documents, written


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_texts(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = remove_repeated_passages(docs).where("removed IS NULL OR trim(text) != ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(kind)))
    return cut.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
