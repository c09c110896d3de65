"""Passages that repeat across documents: found by MinHash keys of short stretches, confirmed word by word, cut but once.

Every stretch of a text gives the smallest hash of the word runs in it as its key, and
neighbouring stretches mostly share theirs. The stretches are so short that two
passages alike enough to be cut always have a whole one in common, with or
without punctuation. Documents that share a key are compared in full with the
first document that has it, and what they repeat from there is removed.

The first document with a key may have only a part of a passage. So where keys
repeat, every run of words as long as the shortest passage is looked up as well,
and documents are also compared with the first one that has the whole run.

An edited passage may still have no whole run in common with any first document.
So a document that has a repeated key, but repeats that place from no first document,
is compared with the others that have it as well. Only places count where others have as many
words around the key as the shortest passage: a common phrase between words of
one's own cannot be part of a passage.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tripyard.llm.tables import map_texts, passing, read_documents, texts, written
from tripyard.llm.words import as_bytes, mix, windows, word_hashes, word_spans
from tripyard.operators.components import connected_components

SHINGLE = 5
FIRST_TURNS = 3  # how often texts are compared with the first of them before all pairs are
GAP = 3  # most words in a row that a passage may have of its own


def common_run(min_words: int, similarity: float) -> int:
    """How many words in a row two similar passages of ``min_words`` or more have in common at least.

    An edit takes four shingles from one passage and five from the other, so the similarity
    bounds the number of edits, and the longest part between them has this length.
    """
    def longest_part(words: int) -> int:
        edits = int((1 - similarity) * (words - SHINGLE + 1) / (SHINGLE - 1 + SHINGLE * similarity) + 1e-9)
        return -(-(words - edits) // (edits + 1))
    return max(SHINGLE, min(map(longest_part, range(min_words, 10 * min_words))))


def _widen(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One value per ``size`` neighbours, joined two by two; there must be that many."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = join(values[:-step], values[step:])
        span += step
    return values


def _both(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0xD1342543DE82EF95) + right)


def stretch_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """The MinHash key of every stretch of ``size`` words: the smallest hash of its runs of two thirds that length."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    run = size * 2 // 3
    return _widen(_widen(hashes, run, _both), size - run + 1, np.minimum)


def hashes_of(text: str) -> np.ndarray:
    data = as_bytes(text, lower=True)
    return word_hashes(data, *word_spans(data))


class Words:
    """A text, or the hashes of its words, as hashes of words and shingles."""

    def __init__(self, words: str | np.ndarray):
        self.hashes = hashes_of(words) if isinstance(words, str) else words
        self.shingles = windows(self.hashes, SHINGLE)

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.shingles, kind="stable")

    @cached_property
    def sorted(self) -> np.ndarray:
        return self.shingles[self.order]


def _shared_words(own: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that the other text has as well, word for word."""
    shared = np.zeros(len(own), bool)
    if min(len(own), len(other)) >= size:
        edges = np.zeros(len(own) + 1, int)
        starts = np.flatnonzero(np.isin(_widen(own, size, _both), _widen(other, size, _both)))
        edges[starts] += 1
        edges[starts + size] -= 1
        shared = np.cumsum(edges[:-1]) > 0
    return shared


def _runs(mask: np.ndarray, gap: int) -> list[tuple[int, int]]:
    """Stretches of true values, joined across up to ``gap`` false ones."""
    edge = np.diff(np.concatenate(([False], mask, [False])).view(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return []
    apart = starts[1:] - ends[:-1] > gap
    return list(zip(starts[np.concatenate(([True], apart))].tolist(), ends[np.concatenate((apart, [True]))].tolist()))


def _place_there(own: Words, other: Words, start: int, stop: int, most_added: float) -> tuple[int, int]:
    """The range of the other text's shingles that a range of one's own repeats.

    Most shingles agree on how far apart the two places are. Of a shingle that the other text
    has several times, the one nearest to that place counts,
    if it is no further off than words added to a similar passage can put it.
    """
    mine, at = np.unique(own.shingles[start:stop], return_index=True)
    low, high = (np.searchsorted(other.sorted, mine, side) for side in ("left", "right"))
    times = high - low
    mine_at, times, low = at[times > 0] + start, times[times > 0], low[times > 0]
    firsts = np.cumsum(times) - times
    there = other.order[np.arange(times.sum()) + np.repeat(low - firsts, times)]
    shifts = there - np.repeat(mine_at, times)
    values, votes = np.unique(shifts, return_counts=True)
    away = np.abs(shifts - values[votes.argmax()])
    nearest = np.repeat(np.minimum.reduceat(away, firsts), times)
    there = there[(away == nearest) & (away <= (stop - start) * most_added)]
    return int(there.min()), int(there.max()) + 1


def repeated_spans(own: Words, other: Words, min_words: int, similarity: float) -> list[tuple[int, int]]:
    """Word ranges of at least ``min_words`` that a text repeats from another one.

    A range may differ in single words as long as the exact Jaccard similarity of the two
    passages' shingles reaches ``similarity``; otherwise only its identical parts count.
    """
    if not len(own.shingles) or not len(other.shingles):
        return []
    at = np.minimum(np.searchsorted(other.sorted, own.shingles), len(other.sorted) - 1)
    present = other.sorted[at] == own.shingles
    covered = np.zeros(len(own.hashes), bool)
    for k in range(SHINGLE):
        covered[k:k + len(present)] |= present
    exact, spans = None, []
    for start, end in _runs(covered, GAP):
        if end - start < min_words:
            continue
        stop = end - SHINGLE + 1
        first = other.order[at[start]]
        if np.array_equal(own.shingles[start:stop], other.shingles[first:first + stop - start]):  # word for word
            spans.append((start, end))
            continue
        there = slice(*_place_there(own, other, start, stop, 1 / similarity - 1))
        mine, theirs = np.unique(own.shingles[start:stop]), np.unique(other.shingles[there])
        common = len(np.intersect1d(mine, theirs, assume_unique=True))
        if common >= similarity * (len(mine) + len(theirs) - common):
            spans.append((start, end))
        else:
            if exact is None:
                exact = _runs(_shared_words(own.hashes, other.hashes, min_words), 0)
            spans += [r for r in exact if start <= r[0] and r[1] <= end]
    return spans


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without these byte ranges and the spaces after them."""
    data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, end in sorted(spans):
        if start > at:
            kept.append(data[at:start])
        at = max(at, end)
        while data[at:at + 1] == b" ":
            at += 1
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def _hashes(cell: pa.ListScalar) -> np.ndarray:
    return cell.values.to_numpy().view(np.uint64)


def _compare(min_words: int, similarity: float, schema: pa.Schema):
    """Compare texts with the first document's, which comes before them; return the ranges of words to remove."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = first = None
        for batch in batches:
            found = []
            for doc_id, hub, mark, words in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "hub", "mark")), batch.column("words")):
                if doc_id == hub:
                    leader, first = hub, Words(_hashes(words).copy())
                elif hub == leader:
                    found += [(doc_id, mark, hub, *span) for span in repeated_spans(Words(_hashes(words)), first, min_words, similarity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*found)) or [[]] * 5, schema.types)], schema=schema)
    return run


def _byte_ranges(text: str, spans: list[dict]) -> list[tuple]:
    """(hub, start, end, words) in bytes for spans that count words."""
    starts, ends = word_spans(as_bytes(text))
    return [(s["hub"], int(starts[s["first"]]), int(ends[s["last"] - 1]), s["last"] - s["first"]) for s in spans]


def _in_bytes(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *r) for doc_id, text, spans in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "spans")))
                    for r in _byte_ranges(text, spans)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, schema.types)], schema=schema)
    return run


def _whole_runs(min_words: int, size: int):
    """The hash of each run of ``min_words`` words whose first stretch has one of the keys in ``repeated``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, found = batch.slice(at, 200), []
                for words, repeated in zip(part.column("words"), part.column("repeated")):
                    hashes = _hashes(words)
                    whole = _widen(hashes, min_words, _both) if len(hashes) >= min_words else hashes[:0]
                    keys = stretch_keys(hashes, size)[:len(whole)]
                    found.append(np.unique(whole[np.isin(keys, _hashes(repeated))]))
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "key"])
    return run


def _known(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """For each text its row, word hashes, stretch keys and which of these are in ``repeated``."""
    for batch in batches:
        for row in range(batch.num_rows):
            hashes = _hashes(batch.column("words")[row])
            keys = stretch_keys(hashes, size)
            known = np.isin(keys, _hashes(batch.column("repeated")[row]))
            yield {n: batch.column(n)[row] for n in batch.schema.names if n != "words"}, hashes, keys, known


def _rows(groups: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of 200 groups at a time; a group has arrays for some columns and one value for the others."""
    def batch() -> pa.RecordBatch:
        at = pa.array(np.repeat(np.arange(len(kept)), [len(g[1]) for g in kept]))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(c).view(np.int64)) if isinstance(c[0], np.ndarray) else pa.array(c, kind).take(at)
            for c, kind in zip(zip(*kept), schema.types)], schema=schema)
    kept = []
    for group in groups:
        kept.append(group)
        if len(kept) == 200:
            yield batch()
            kept = []
    if kept:
        yield batch()


def _surroundings(size: int, min_words: int, schema: pa.Schema):
    """(doc_id, shingle) of the words that a passage of ``min_words`` with one of the ``repeated`` stretches can have."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row, hashes, keys, known in _known(batches, size):
            edges = np.zeros(len(hashes) + 1, int)
            at = np.flatnonzero(known)
            np.add.at(edges, np.maximum(at - min_words, 0), 1)
            np.add.at(edges, np.minimum(at + size + min_words, len(hashes)), -1)
            shingles = windows(hashes, SHINGLE)
            yield row["doc_id"].as_py(), np.unique(shingles[np.cumsum(edges)[:len(shingles)] > 0])
    return lambda batches: _rows(found(batches), schema)


def _sources(size: int, min_words: int, schema: pa.Schema):
    """(doc_id, key, source) for each key in ``repeated`` whose stretch others have with enough words around it.

    ``common`` has the shingles that others have as well. The source is the first document from which the
    text repeats the stretch, or the document itself where it repeats it from none.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row, hashes, keys, known in _known(batches, size):
            shared = np.isin(windows(hashes, SHINGLE), _hashes(row["common"]))
            covered, wide = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
            for k in range(SHINGLE):
                covered[k:k + len(shared)] |= shared
            for start, end in _runs(covered, GAP):
                wide[start:end] = end - start >= min_words
            known &= _widen(shared, size - SHINGLE + 1, np.logical_and) & wide[:len(keys)]
            names, source = [row["doc_id"].as_py()], np.zeros(len(keys), int)
            for span in sorted(row["spans"].as_py() or [], key=lambda s: s["hub"], reverse=True):
                source[span["first"]:max(span["first"], span["last"] + 1 - size)] = len(names)
                names.append(span["hub"])
            for number in np.unique(source[known]):
                yield names[0], np.unique(keys[known & (source == number)]), names[number]
    return lambda batches: _rows(found(batches), schema)


def _with_first(keyed: DataFrame) -> DataFrame:
    """(doc_id, key, hub) for keys of several documents; hub is the first of them."""
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    return keyed.join(hubs.drop("last"), "key")


def _passages(words: DataFrame, pairs: DataFrame, min_words: int, similarity: float, unit_rows: int) -> DataFrame:
    """What the documents of each pair (doc_id, hub) repeat from its hub."""
    id_type = words.schema["doc_id"].dataType
    kind, arrow = id_type.simpleString(), to_arrow_type(id_type)
    # a document that many repeat from is sent to as many units as its followers need
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / unit_rows).cast("int").alias("blocks"))
    followers = (pairs.join(blocks, "hub")
                 .select("doc_id", "hub", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")))
    leaders = blocks.select(F.col("hub").alias("doc_id"), "hub",
                            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    spans = pa.schema([("doc_id", arrow), ("mark", pa.int64()), ("hub", arrow), ("first", pa.int64()), ("last", pa.int64())])
    return (followers.unionByName(leaders).join(words, "doc_id").repartition("hub", "block")
            .sortWithinPartitions("hub", "block", F.col("doc_id") != F.col("hub"))
            .mapInArrow(_compare(min_words, similarity, spans), f"doc_id {kind}, mark long, hub {kind}, first long, last long"))


def _stretch_sources(words: DataFrame, repeated: DataFrame, found: DataFrame, min_words: int, size: int) -> DataFrame:
    """(doc_id, key, source) for the stretches in ``repeated`` that can be part of a passage of several of its documents."""
    id_type = words.schema["doc_id"].dataType
    kind, arrow = id_type.simpleString(), to_arrow_type(id_type)
    around = words.join(repeated, "doc_id").mapInArrow(
        _surroundings(size, min_words, pa.schema([("doc_id", arrow), ("key", pa.int64())])), f"doc_id {kind}, key long")
    # step by step, so that the shuffles of shingles and of texts do not fill the disks together
    with passing(around, "surroundings") as around:
        with passing(around.groupBy("key").count().where("count > 1").select("key"), "common-shingles") as several:
            common = written(around.join(several, "key").groupBy("doc_id").agg(F.collect_list("key").alias("common")), "shared-surroundings")
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("hub", "first", "last")).alias("spans"))
    return written(words.join(repeated.join(common, "doc_id").join(spans, "doc_id", "left"), "doc_id").mapInArrow(
        _sources(size, min_words, pa.schema([("doc_id", arrow), ("key", pa.int64()), ("source", arrow)])),
        f"doc_id {kind}, key long, source {kind}"), "stretch-sources")


def _repeated_words(words: DataFrame, shared: DataFrame, min_words: int, similarity: float, unit_rows: int) -> DataFrame:
    """(doc_id, mark, hub, first, last): ranges of words of a document that repeat a passage of an earlier one."""
    kind = words.schema["doc_id"].dataType.simpleString()
    size = common_run(min_words, similarity)
    runs = words.join(shared.select("doc_id", "repeated"), "doc_id").mapInArrow(_whole_runs(min_words, size), f"doc_id {kind}, key long")
    with passing(runs, "whole-runs") as runs:
        pairs = written(shared.select("doc_id", F.explode("hubs").alias("hub"))
                        .unionByName(_with_first(runs).select("doc_id", "hub")).where("doc_id != hub").distinct(), "passage-pairs")
    found = written(_passages(words, pairs, min_words, similarity, unit_rows), "first-passages")

    # What a text repeats from nowhere is compared with where it stands elsewhere. Most texts that have it of their own are
    # like the first of them, so they are compared with that one, again and again, before the rest is compared pair by pair.
    sources = _stretch_sources(words, shared.select("doc_id", "repeated"), found, min_words, size)
    others = sources.where("source != doc_id").groupBy("key", "source").agg(F.min("doc_id").alias("hub")).select("key", "hub")
    own = sources.where("source = doc_id").select("key", "doc_id")
    for turn in range(FIRST_TURNS + 1):
        firsts = own.groupBy("key").agg(F.min("doc_id").alias("hub"))
        hubs = firsts if turn < FIRST_TURNS else own.withColumnRenamed("doc_id", "hub")
        if turn == 1:  # of the texts that repeat it from the same document, the first
            hubs = hubs.unionByName(others)
        new = written(own.join(hubs, "key").where("hub < doc_id").select("doc_id", "hub").distinct()
                      .join(pairs, ["doc_id", "hub"], "left_anti"), "more-pairs")
        more = written(_passages(words, new, min_words, similarity, unit_rows), "more-passages")
        found, pairs = found.unionByName(more), pairs.unionByName(new)
        if turn < FIRST_TURNS:
            left = own if turn == 0 else own.join(firsts.withColumnRenamed("hub", "doc_id"), ["key", "doc_id"], "left_anti")
            left = written(left.groupBy("doc_id").agg(F.collect_list("key").alias("repeated")), "unrepeated-stretches")
            own = _stretch_sources(words, left, found, min_words, size).where("source = doc_id").select("key", "doc_id")
    return found


def repeated_passages(docs: DataFrame, min_words: int, similarity: float, unit_rows: int) -> DataFrame:
    """(doc_id, hub, start, end, words): byte ranges of a document that repeat a passage of an earlier one."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = common_run(min_words, similarity)
    keys = map_texts(docs, lambda: lambda text: (np.unique(stretch_keys(hashes_of(text), size)).view(np.int64),), "keys array<long>")
    with passing(keys, "stretch-keys") as keys:
        shared = written(_with_first(keys.select("doc_id", F.explode("keys").alias("key"))).groupBy("doc_id").agg(
            F.collect_list("key").alias("repeated"), F.collect_set("hub").alias("hubs")), "shared-stretches")
    # only these texts can have passages; their word hashes take their place until all are found
    hashes = map_texts(docs.join(shared.select("doc_id"), "doc_id", "left_semi"),
                       lambda: lambda text: (hashes_of(text).view(np.int64), crc32(text.encode("utf-8", "surrogatepass"))),
                       "words array<long>, mark long")
    with passing(hashes, "word-hashes") as words:
        found = _repeated_words(words, shared, min_words, similarity, unit_rows)
    # the mark tells texts apart that have the same ID
    spans = found.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("hub", "first", "last")).alias("spans"))
    id_type, count = to_arrow_type(docs.schema["doc_id"].dataType), pa.int64()
    return docs.withColumn("mark", F.crc32("text")).join(spans, ["doc_id", "mark"]).mapInArrow(
        _in_bytes(pa.schema([("doc_id", id_type), ("hub", id_type), ("start", count), ("end", count), ("words", count)])),
        f"doc_id {kind}, hub {kind}, start long, end long, words long")


def _cut(text: pd.Series, removed: pd.Series) -> pd.Series:
    return pd.Series([t if r is None else without_spans(t, [(s["start"], s["end"]) for s in r])
                      for t, r in zip(text, removed)], dtype=object)


def remove_repeated_passages(documents: DataFrame, min_words: int = 50, similarity: float = 0.8,
                             unit_rows: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts, and what was cut.

    A passage of ``min_words`` words or more stays in the document with the smallest
    ID and is cut from the others. Column ``removed`` lists the cuts: byte range in
    the original text, words, and the document it repeats (ranges overlap where
    several documents have the passage); it is null where the text is unchanged. ``cluster_id`` is the smallest ID among the documents that such
    passages connect, null for a document without any; both replace columns of
    these names. Null texts come back empty. IDs must be unique; rows with a null
    ID are returned as they are.
    """
    docs = texts(documents, id_col, text_col)
    passages = written(repeated_passages(docs.where("doc_id IS NOT NULL"), min_words, similarity, unit_rows),
                       "repeated-passages")
    clusters = connected_components(passages.select("doc_id", "hub").distinct(), "doc_id", "hub")
    cuts = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "words", "hub"))).alias("removed"))
    marks = (clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster_id"))
             .join(cuts, "doc_id", "left").withColumnRenamed("doc_id", id_col))
    return (documents.drop("removed", "cluster_id").join(marks, id_col, "left")
            .withColumn(text_col, F.pandas_udf(_cut, "string")(F.coalesce(F.col(text_col), F.lit("")), "removed")))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without the passages they repeat from others."""
    return remove_repeated_passages(read_documents(spark, folder)).select("doc_id", "text", "removed", "cluster_id")
