"""Lines that many documents share, kept once: an index that takes documents in and gives them back.

The index keeps one reference for every document and distinct line, and the exact
number of documents of each line that enough of them hold. Cuckoo filters over those
lines, one per shard, are small enough to send to every task: a document's lines are
tested there, and only the few that pass are looked up in the exact table. Cuckoo
filters can forget a line again, so taking documents out restores what the index said
before they came in.
"""

import uuid

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.tables import new_folder, read_documents, texts, written

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = b" \t\n\x0b\f\r"
REFERENCES = "line binary, doc_id {id}, change int"
CROWDED = "line binary, documents long, last {id}"
FILTERS = "shard int, filter binary"


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """A 16-byte key for each line of a text; None where the stripped line has under ``min_chars`` characters."""
    keys = []
    for line in text.encode("utf-8", "surrogatepass").translate(_LOWER).split(b"\n"):
        line = line.strip(_SPACE)
        long_enough = len(line) >= min_chars and (
            len(line) >= 4 * min_chars or len(line.decode("utf-8", "surrogatepass")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long_enough else None)
    return keys


class CuckooFilter:
    """A set of 64-bit hashes that may hold too much but never too little, and can forget.

    A hash is kept as 16 bits in one of two buckets of four places, and either bucket follows
    from the other and these 16 bits. When a table is full, another one is added.
    """

    BUCKETS = 1 << 13

    def __init__(self, data: bytes = b""):
        self.tables = list(np.frombuffer(data, np.uint16).reshape(-1, self.BUCKETS, 4).copy())

    def to_bytes(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return marks, ((hashes >> np.uint64(20)) % np.uint64(self.BUCKETS)).astype(np.int64)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ ((marks.astype(np.int64) * 0x5BD1E995) >> 7) % self.BUCKETS

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first = self._places(hashes)
        second, found = self._other(first, marks), np.zeros(len(hashes), bool)
        for table in self.tables:
            found |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)
        return found

    @staticmethod
    def _replace(table: np.ndarray, buckets: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """In each bucket replace one ``old`` by ``new``; one request a bucket at a time. Returns which were served."""
        served = np.zeros(len(buckets), bool)
        waiting = np.arange(len(buckets))
        while len(waiting):
            _, first = np.unique(buckets[waiting], return_index=True)
            turn = waiting[first]
            fits = table[buckets[turn]] == old[turn, None]
            hit = fits.any(axis=1)
            table[buckets[turn][hit], fits.argmax(axis=1)[hit]] = new[turn][hit]
            served[turn[hit]] = True
            waiting = np.delete(waiting, first)
        return served

    def add(self, hashes: np.ndarray) -> None:
        """Take in hashes; one that is given twice must be removed twice."""
        marks, bucket = self._places(hashes)
        if not self.tables:
            self.tables.append(np.zeros((self.BUCKETS, 4), np.uint16))
        draw, kicks = np.random.default_rng(len(hashes)), 0
        while len(marks):
            table, empty = self.tables[-1], np.zeros(len(marks), np.uint16)
            for _ in range(2):
                served = self._replace(table, bucket, empty, marks)
                marks, bucket, empty = marks[~served], bucket[~served], empty[~served]
                bucket = self._other(bucket, marks)
            if kicks == 100:
                self.tables.append(np.zeros_like(table))
                kicks = 0
            elif len(marks):  # one of each full bucket makes room and moves to its other bucket
                kicks += 1
                _, turn = np.unique(bucket, return_index=True)
                at = draw.integers(0, 4, len(turn))
                out = table[bucket[turn], at]
                table[bucket[turn], at] = marks[turn]
                marks[turn] = out
                bucket[turn] = self._other(bucket[turn], out)

    def remove(self, hashes: np.ndarray) -> None:
        """Forget hashes that were taken in before."""
        marks, bucket = self._places(hashes)
        for table in self.tables:
            for _ in range(2):
                served = self._replace(table, bucket, marks, np.zeros_like(marks))
                marks, bucket = marks[~served], bucket[~served]
                bucket = self._other(bucket, marks)


def _hashes(lines: pa.Array | pa.ChunkedArray | list) -> np.ndarray:
    return np.frombuffer(b"".join(k.as_py() if isinstance(k, pa.Scalar) else k for k in lines), "<u8")[::2]


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % shards


class LineIndex:
    """An index of lines in ``folder``, a path all executors share.

    ``min_documents`` is how many documents must hold a line to make it a shared one, of at least
    ``min_chars`` characters after stripping. Filters are sent to all tasks while they take at most ``max_filter_bytes``; beyond
    that every line is looked up in the exact table. Each change writes new tables and then
    replaces the object's view of them, so a failed change leaves the index as it was;
    ``tables`` names the paths to open it again with.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 3, min_chars: int = 20, shards: int = 64,
                 id_type: str = "long", max_filter_bytes: int = 1 << 26, tables: dict | None = None):
        self.spark, self.folder, self.id_type, self.shards = spark, folder.rstrip("/"), id_type, shards
        self.min_documents, self.min_chars, self.max_filter_bytes = min_documents, min_chars, max_filter_bytes
        self.tables = tables or {"references": [], "crowded": None, "filters": None}

    def _save(self, df: DataFrame, name: str) -> str:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def _load(self, name: str, schema: str) -> DataFrame:
        schema, paths = schema.format(id=self.id_type), self.tables[name]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*([paths] if isinstance(paths, str) else paths)) if paths else self.spark.createDataFrame([], schema)

    def references(self) -> DataFrame:
        """(line, doc_id, change): +1 for a document's distinct line taken in, -1 for one given back."""
        return self._load("references", REFERENCES)

    def shared_lines(self) -> DataFrame:
        """(line, documents, last): exact counts of the lines held by enough documents, and the largest ID among these."""
        return self._load("crowded", CROWDED)

    def add(self, documents: DataFrame) -> None:
        """Take in documents (doc_id, text)."""
        least, kind = self.min_chars, self.id_type

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    found = [{k for k in line_keys(t.as_py(), least) if k} for t in part.column("text")]
                    rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k for f in found for k in f], pa.binary()), part.column("doc_id").take(rows),
                         pa.array(np.ones(len(rows), np.int32))], ["line", "doc_id", "change"])

        self._apply(texts(documents).mapInArrow(run, REFERENCES.format(id=kind)))

    def remove(self, doc_ids: DataFrame) -> None:
        """Give back the documents with these IDs (column doc_id)."""
        gone = doc_ids.select(F.col("doc_id").alias("gone")).distinct()
        held = self.references().join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi")
        self._apply(held.groupBy("line", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
                    .select("line", "doc_id", (-F.col("n")).cast("int").alias("change")))

    def _apply(self, changes: DataFrame) -> None:
        """Write the changed references, recount the lines they touch, and bring the filters in line."""
        first = not self.tables["references"]
        path = self._save(changes, "references")
        references, changes = [*self.tables["references"], path], self.spark.read.schema(changes.schema).parquet(path)
        held, before = changes, self.shared_lines()
        if not first:
            touched = written(changes.select("line").distinct(), "touched-lines")
            held = self.references().unionByName(changes).join(touched, "line", "left_semi")
        now = (held.groupBy("line", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
               .groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
               .where(F.col("documents") >= self.min_documents))
        if not first:
            now = now.unionByName(before.join(touched, "line", "left_anti"))
        crowded = self._save(now, "crowded")
        after = self.spark.read.schema(before.schema).parquet(crowded)
        crossed = after.join(before, "line", "left_anti").select("line", F.lit(1).alias("change")).unionByName(
            before.join(after, "line", "left_anti").select("line", F.lit(-1).alias("change")))
        filters = self._save(self._updated_filters(crossed), "filters")
        self.tables = {"references": references, "crowded": crowded, "filters": filters}

    def _updated_filters(self, crossed: DataFrame) -> DataFrame:
        shards = self.shards

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = _hashes(batch.column("line"))
                yield pa.RecordBatch.from_arrays([pa.array(_shard(hashes, shards).astype(np.int32)),
                                                  pa.array(hashes.view(np.int64)), batch.column("change")],
                                                 ["shard", "hash", "change"])

        def update(old: pa.Table, new: pa.Table) -> pa.Table:
            shard = (old if old.num_rows else new).column("shard")[:1]
            cuckoo = CuckooFilter(old.column("filter")[0].as_py() if old.num_rows else b"")
            hashes, change = new.column("hash").to_numpy().view(np.uint64), new.column("change").to_numpy()
            cuckoo.remove(hashes[change < 0])
            if (change > 0).any():
                cuckoo.add(hashes[change > 0])
            return pa.table({"shard": shard, "filter": pa.array([cuckoo.to_bytes()], pa.binary())})

        moved = crossed.mapInArrow(place, "shard int, hash long, change int")
        return (self._load("filters", FILTERS).groupBy("shard").cogroup(moved.groupBy("shard"))
                .applyInArrow(update, FILTERS))

    def _small_filters(self) -> dict[int, bytes] | None:
        """All filters by shard, or None when they are too large to send to every task."""
        filters = self._load("filters", FILTERS)
        if (filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > self.max_filter_bytes:
            return None
        return {r["shard"]: r["filter"] for r in filters.toArrow().to_pylist()}

    def lines_to_drop(self, documents: DataFrame) -> DataFrame:
        """(doc_id, lines): the shared lines of each document that another one with a larger ID keeps."""
        least, shards = self.min_chars, self.shards
        filters = self.spark.sparkContext.broadcast(self._small_filters())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = filters.value and {shard: CuckooFilter(data) for shard, data in filters.value.items()}
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part, rows, lines = batch.slice(at, 1000), [], []
                    for row, text in enumerate(part.column("text")):
                        found = {k for k in line_keys(text.as_py(), least) if k}
                        rows += [row] * len(found)
                        lines += found
                    hashes, rows = _hashes(lines), np.array(rows, int)
                    maybe = np.full(len(lines), filters.value is None)
                    if known:
                        shard = _shard(hashes, shards)
                        for k in np.unique(shard).tolist():
                            if k in known:
                                maybe[shard == k] = known[k].contains(hashes[shard == k])
                    hits = np.flatnonzero(maybe)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows[hits])),
                                                      pa.array([lines[h] for h in hits], pa.binary())], ["doc_id", "line"])

        maybe = texts(documents).mapInArrow(run, f"doc_id {self.id_type}, line binary")
        return (maybe.join(self.shared_lines(), "line").where(~F.col("doc_id").eqNullSafe(F.col("last")))
                .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))

    def clean(self, documents: DataFrame) -> DataFrame:
        """The documents without lines that others keep: all columns, ``text`` cut, ``n_lines`` and ``n_dropped``.

        ``n_lines`` counts the lines before. A null text is one empty line. Columns of the two new names are replaced.
        """
        least = self.min_chars

        columns = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
        docs = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
                                F.coalesce("text", F.lit("")).alias("text"))
        drops = self.lines_to_drop(documents).withColumnRenamed("doc_id", "id")
        schema = f"row {docs.schema['row'].dataType.simpleString()}, text string, n_lines long, n_dropped long"

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part, kept, before, dropped = batch.slice(at, 1000), [], [], []
                    for text, gone in zip(part.column("text").to_pylist(), part.column("lines").to_pylist()):
                        before.append(text.count("\n") + 1)
                        if gone:
                            gone = set(gone)
                            lines = [ln for ln, key in zip(text.split("\n"), line_keys(text, least)) if key not in gone]
                            text = "\n".join(lines)
                        kept.append(text)
                        dropped.append(before[-1] - len(lines) if gone else 0)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row"), pa.array(kept, pa.string()), pa.array(before, pa.int64()),
                         pa.array(dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

        return (docs.join(drops, F.col("row.doc_id").eqNullSafe(F.col("id")), "left").select("row", "text", "lines")
                .mapInArrow(cut, schema).select("row.*", "text", "n_lines", "n_dropped"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """All documents without the lines that at least ``min_documents`` of them share, except in the one with the largest ID.

    Lines are equal after stripping white space at both ends and lower-casing A-Z.
    Rows that repeat an ID count as one document; so do rows without an ID, as the smallest one. An empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_folder(spark, "line-index"), min_documents, min_chars,
                      id_type=documents.schema["doc_id"].dataType.simpleString())
    index.add(documents)
    return index.clean(documents)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what is left of every document of a folder."""
    return drop_shared_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
