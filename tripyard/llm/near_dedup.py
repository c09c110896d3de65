"""Near-duplicate documents: a Hamming join over MinHash signatures, confirmed on full shingle sets.

A signature has up to 80 MinHash values of 16 bits, cut into chunks. How many
values two signatures may differ in follows from the similarity asked for; the limit misses
at most one in ten thousand pairs of texts that just reach it. There are more than half as
many chunks as allowed differences, so by the pigeonhole principle every pair within the limit has a
chunk with at most one. Each chunk is therefore entered once for each of its values, with
that value left out, and such a pair always meets under a common key.
"""

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.tables import map_texts, read_documents, texts, written
from tripyard.llm.words import mix, shingles
from tripyard.operators.components import connected_components

MOST_VALUES, MISSED = 80, 1e-4
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, MOST_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def allowed_differences(share: tuple[int, int], values: int) -> int:
    """In how many of its values a signature may differ from that of a text of this similarity."""
    differs = (1 - share[0] / share[1]) * 65535 / 65536
    within = 0.0
    for n in range(values):
        within += comb(values, n) * differs ** n * (1 - differs) ** (values - n)
        if 1 - within <= MISSED:
            return n
    return values


def signature_layout(share: tuple[int, int]) -> tuple[int, int]:
    """(chunks, values in each): the longest chunks with which one difference in the best chunk is enough."""
    for size in range(6, 1, -1):
        for chunks in range(2, MOST_VALUES // size + 1):
            if allowed_differences(share, chunks * size) < 2 * chunks:
                return chunks, size
    raise ValueError(f"a similarity of {share[0]}/{share[1]} is too low for signatures of {MOST_VALUES} values")


def signature(found: np.ndarray, values: int) -> bytes:
    """16 bits of each MinHash value of a shingle set."""
    least = np.full(values, ~np.uint64(0))
    for at in range(0, len(found), 4096):
        np.minimum(least, np.multiply.outer(_FACTORS[:values], found[at:at + 4096]).min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def describe(text: str, values: int) -> tuple:
    """(number of distinct shingles, 128-bit fingerprint of the set, signature); the last two are null without words."""
    found = shingles(text)
    if not len(found):
        return 0, None, None
    sums = [int(mix(found ^ np.uint64(salt)).sum()) for salt in (0x5BD1E995, 0xC2B2AE35)]
    return len(found), b"".join(s.to_bytes(8, "little") for s in sums), signature(found, values)


def chunk_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """The keys of each signature: every chunk with each of its values left out in turn."""
    size = signatures.shape[1] // chunks
    factors = np.random.default_rng(21).integers(1, 1 << 63, (chunks, size, size), dtype=np.uint64)
    salts = factors.sum(axis=2)
    factors[:, np.arange(size), np.arange(size)] = 0
    values = signatures.reshape(-1, chunks, 1, size).astype(np.uint64) + np.uint64(1)
    return mix((mix(values * factors) * (factors != 0)).sum(axis=3) + salts).reshape(len(signatures), -1)


def _signatures(column: pa.Array | pa.ChunkedArray, values: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, values)


def _emit_keys(chunks: int, values: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                keys = chunk_keys(_signatures(part.column("signature"), values), chunks)
                rows = pa.array(np.repeat(np.arange(part.num_rows), keys.shape[1]))
                yield pa.RecordBatch.from_arrays([part.column("rep").take(rows), pa.array(keys.view(np.int64).ravel())],
                                                 ["rep", "key"])
    return run


def _confirm(share: tuple[int, int]):
    """Link the texts of a unit whose sets overlap enough; texts already linked through others need no check."""
    most, whole = share
    chunks, size = signature_layout(share)
    max_apart = allowed_differences(share, chunks * size)

    def run(unit: pa.Table) -> pa.Table:
        ids = unit.column("rep").to_pylist()
        sets = [shingles(t.as_py()) for t in unit.column("text")]
        sizes = np.array([len(s) for s in sets])
        marks = _signatures(unit.column("signature"), chunks * size)
        group, links = np.arange(len(ids)), []
        for i in range(1, len(ids)):
            fits = (group[:i] != group[i]) & (whole * np.minimum(sizes[:i], sizes[i]) >= most * np.maximum(sizes[:i], sizes[i]))
            near = np.flatnonzero(fits)
            apart = (marks[near] != marks[i]).sum(axis=1)
            near, apart = near[apart <= max_apart], apart[apart <= max_apart]
            for j in near[np.argsort(apart, kind="stable")]:
                if group[j] == group[i]:
                    continue
                at = np.minimum(np.searchsorted(sets[j], sets[i]), sizes[j] - 1)
                common = int((sets[j][at] == sets[i]).sum())
                if whole * common >= most * int(sizes[i] + sizes[j] - common):
                    links.append((ids[i], ids[j]))
                    group[group == group[i]] = group[j]
        kind = unit.schema.field("rep").type
        return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})
    return run


def similar_texts(docs: DataFrame, sets: DataFrame, share: tuple[int, int], unit_shingles: int) -> DataFrame:
    """Confirmed links (a, b) that connect all distinct texts whose sets overlap enough.

    Texts under a common key are linked to the first of them; the components of
    these links hold every candidate pair. A component is confirmed in one unit
    or, beyond ``unit_shingles``, in a unit for every two of its blocks, so that no
    task ever holds a large component.
    """
    chunks, size = signature_layout(share)
    keys = sets.select("rep", "signature").mapInArrow(
        _emit_keys(chunks, chunks * size), f"rep {sets.schema['rep'].dataType.simpleString()}, key long")
    hubs = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last").drop("last")
    met = keys.join(hubs, "key").where("rep != hub").select("rep", "hub").distinct()
    candidates = (connected_components(met, "rep", "hub").withColumnRenamed("node", "rep")
                  .join(sets.select("rep", "n_shingles", "signature"), "rep"))
    weight = candidates.groupBy("component").agg(F.ceil(F.sum("n_shingles") / unit_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    units = (candidates.join(weight, "component").withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("rep", "signature", "component", F.least("own", "other").alias("first"),
                     F.greatest("own", "other").alias("second")))
    kind = sets.schema["rep"].dataType.simpleString()
    one_text = docs.withColumnRenamed("doc_id", "rep")
    return (units.join(one_text, "rep").groupBy("component", "first", "second")
            .applyInArrow(_confirm(share), f"a {kind}, b {kind}"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    share: tuple[int, int] = (85, 100), unit_shingles: int = 3_000_000) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Texts are linked when their sets of five-word shingles (words lower-cased in A-Z)
    have a Jaccard similarity of at least ``share``, given as a fraction. A text
    of fewer words is one shingle; null texts and texts without words are linked
    with nothing. component_id is the smallest ID in reach, and that document is
    kept. Texts with equal sets are compared once. IDs must be unique and not
    null for the join that confirms texts; rows repeating an ID with another text
    share its component.
    """
    docs = texts(documents, id_col, text_col)
    chunks, size = signature_layout(share)
    described = written(map_texts(docs, lambda: partial(describe, values=chunks * size), "n_shingles long, set_id binary, signature binary"), "signatures")
    sets = written(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "distinct-sets")
    links = written(similar_texts(docs, sets, share, unit_shingles), "similar-texts")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "rep")
    classes = sets.join(groups, "rep", "left").select("set_id", F.coalesce("component", "rep").alias("component_id"))
    return (described.join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """The documents with one of each group of texts linked by a similarity of at least ``share``."""
    kept = near_duplicates(documents, share=share).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of a folder."""
    return near_duplicates(read_documents(spark, folder))
