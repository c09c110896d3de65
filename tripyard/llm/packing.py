"""Pack documents into training sequences of fixed length, best fit first, keeping copies and sources apart."""

import os

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.tables import map_texts, read_documents, written
from tripyard.llm.token_files import word_tokenizer


class Bins:
    """Open bins by the room they have left.

    Each bin carries a bitmap of the duplicate clusters in it and one bitmap per
    level of source use: a source's bit in level k says that the bin has more than k of
    its documents.
    """

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source, self.count = capacity, per_source, 0
        self.by_room = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while a bin with room r exists

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """(bin, offset) in the tightest bin that fits and has no conflict; a new bin when there is none."""
        later = self.rooms >> size
        room = size
        while later:
            step = (later & -later).bit_length() - 1
            room, later = room + step, later >> step
            bins = self.by_room[room]
            for at, (number, clusters, levels) in enumerate(bins):
                if not clusters & cluster and not levels[-1] & source:
                    bins[at] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms ^= 1 << room
                    return self._put(number, clusters, levels, room, size, source, cluster)
            room, later = room + 1, later >> 1
        self.count += 1
        return self._put(self.count - 1, 0, (0,) * self.per_source, self.capacity, size, source, cluster)

    def _put(self, number, clusters, levels, room, size, source, cluster) -> tuple[int, int]:
        carried, after = source, []
        for level in levels:
            after.append(level | carried)
            carried &= level
        left = room - size
        if left:
            self.by_room[left].append((number, clusters | cluster, tuple(after)))
            self.rooms |= 1 << left
        return number, self.capacity - room


def _bits() -> dict:
    """Numbers distinct values as single bits, in order of appearance."""
    class Numbered(dict):
        def __missing__(self, key):
            self[key] = 1 << len(self)
            return self[key]
    return Numbered()


def _pack(capacity: int, per_source: int):
    def run(group: pa.Table) -> pa.Table:
        number = group.column("lot")[0].as_py()
        rows = sorted(zip(*(group.column(c).to_pylist() for c in ("n_tokens", "doc_id", "source", "cluster"))),
                      key=lambda r: (-r[0], str(r[1])))
        bins, sources, clusters, out = Bins(capacity, per_source), _bits(), _bits(), []
        for n, doc_id, source, cluster in rows:
            at = 0
            while n - at > capacity or n - at == capacity:  # whole sequences of one long document
                out.append((doc_id, number << 32 | bins.count, 0, at, capacity))
                bins.count += 1
                at += capacity
            if n > at:
                place, offset = bins.place(n - at, sources[source], clusters[cluster])
                out.append((doc_id, number << 32 | place, offset, at, n - at))
        kind = group.schema.field("doc_id").type
        columns = list(zip(*out)) or [[]] * 5
        return pa.table({name: pa.array(c, k) for name, c, k in zip(
            ["doc_id", "bin_id", "bin_offset", "first_token", "n_tokens"], columns, [kind, *[pa.int64()] * 4])})
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, per_source: int = 3,
                   lot_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Where each document goes: doc_id, bin_id, bin_offset, first_token, n_tokens.

    A document counts its tokens and one end token. One longer than ``capacity``
    fills bins of its own and has one row per bin; only what is left over is packed. A bin
    never holds two documents with the same text (A-Z lower-cased), nor
    more than ``per_source`` of one source; null sources count as one source. Null
    and empty texts take just their end token and are copies of each other.

    Documents are dealt at random into lots of about ``lot_rows``, each packed on its
    own from the longest to the shortest, so that no source or group of copies
    gathers in one task. About half a bin per lot is lost by that.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    described = documents.select(
        F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                 F.xxhash64(F.translate(text, letters, letters.lower())).alias("cluster")).alias("doc_id"),
        text.alias("text"))

    def make():
        encode = word_tokenizer(tokenizer_path).encode
        return lambda t: (len(encode(t)) // 4 + 1,)

    sizes = written(map_texts(described, make, "n_tokens long").select("doc_id.*", "n_tokens"), "document-sizes")
    lots = max(1, round(sizes.count() / lot_rows))
    lot = F.pmod(F.xxhash64("doc_id", "cluster", F.lit(7)), F.lit(lots))
    kind = sizes.schema["doc_id"].dataType.simpleString()
    return sizes.withColumn("lot", lot).groupBy("lot").applyInArrow(
        _pack(capacity, per_source), f"doc_id {kind}, bin_id long, bin_offset long, first_token long, n_tokens long")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 4,096 tokens from all documents of a folder."""
    return pack_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
