"""Token-ID files: documents in ID order, their IDs in compressed planes with a chunk index.

Layout of a file, integers little-endian:

    "TKPLANE1" | chunks | documents | index | index length (8 bytes) | "TKPLANE1"

A chunk holds up to 65,536 token IDs as unsigned 32-bit integers, transposed:
byte plane k has byte k of every ID (bit plane k has bit k of every ID), and
each plane is one zstandard frame. Planes of high bytes are all zeros and take
almost no space. ``documents`` is an Arrow stream of (doc_id, n_tokens). The
index is JSON: plane kind, place of ``documents``, and for each chunk its
offset, its number of IDs and the size of each plane, so that a reader can fetch
any range of IDs alone.
"""

import json
import os
import uuid
import zlib

from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import zstandard

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tripyard.llm.tables import Shared, new_folder, read_documents, texts, written

MAGIC = b"TKPLANE1"
CHUNK_IDS = 65_536


def _is_western(text: str) -> bool:
    """Whether a text has only characters of Latin-1, whose small letters do not depend on what stands beside them."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class Remembered(dict):
    """Values by key, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self[""] = make, b""

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class WordTokenizer:
    """Encodes texts by a tokenizer file whose tokens never span spaces or line breaks, ignore case and part letters from signs.

    Such a tokenizer treats the stretches between them one by one, so each
    distinct stretch is encoded once and looked up from then on. Signs after a
    letter are looked up apart from the word, and ASCII words in lower case, which leaves about half as
    many distinct ones. Stretches of nothing but Latin letters go straight to the tokenizer's model, each letter as its
    other steps hand it on; those steps take most of the time of a short word.
    """

    SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # not the apostrophe, which tokens join to letters

    def __init__(self, path: str, max_words: int = 250_000):
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.model, self.letters = self.tokenizer.model, self._letters()
        self.small = str.maketrans(self.letters)
        self.known, self.parts, self.older = Remembered(self._word), Remembered(self._part), {}

    def _letters(self) -> dict[str, str]:
        """What the model gets for each small Latin letter; empty if words of these letters do not reach it whole."""
        def handed_on(word: str) -> list[str]:
            normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
            split = self.tokenizer.pre_tokenizer
            return [part for part, _ in split.pre_tokenize_str(normal)] if split else [normal]
        letters = [c for c in map(chr, range(0x180)) if c.isalpha() and c == c.lower()]
        found = {c: "".join(handed_on(c)) for c in letters}
        return found if handed_on("".join(letters)) == ["".join(found.values())] else {}

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(self.SIGNS)
        if stem[-1:].lower().isalpha():
            return self.parts[stem.lower() if stem.isascii() else stem] + self.parts[word[len(stem):]]
        return self.parts[word.lower() if word.isascii() else word]  # some letters turn into a letter and a mark

    def _part(self, part: str) -> bytes:
        if part in self.older:
            return self.older[part]
        if self.letters.keys() >= set(part):
            ids = [token.id for token in self.model.tokenize(part if part.isascii() else part.translate(self.small))]
        else:
            ids = self.tokenizer.encode([part], is_pretokenized=True, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token IDs of a text as little-endian unsigned 32-bit integers."""
        words = (text.lower() if _is_western(text) else text).replace("\n", " ").split(" ")
        data = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > self.max_words:
            self.known = Remembered(self._word)
        if len(self.parts) > self.max_words:  # what is in use moves over from the older half
            self.older, self.parts = self.parts, Remembered(self._part)
        return data


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for this file, with the words it knows by now."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return Shared.get(path, lambda: WordTokenizer(path))


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose 32-bit IDs into 4 byte planes or 32 bit planes."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [np.packbits(plane, bitorder="little").tobytes() for plane in table.T]
    return [plane.tobytes() for plane in table.T]


def from_planes(planes: list[bytes], count: int, bits: bool = False) -> np.ndarray:
    """The IDs that ``to_planes`` took apart."""
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if bits:
        rows = [np.unpackbits(r, count=count, bitorder="little") for r in rows]
    table = np.ascontiguousarray(np.stack(rows).T)
    return (np.packbits(table, axis=1, bitorder="little") if bits else table).reshape(-1).view("<u4")


def filesystem(path: str) -> tuple[FileSystem, str]:
    """The file system and the path in it of a URI or an absolute path."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return FileSystem.from_uri(path)


class TokenFileWriter:
    """Appends documents to one file; holds one chunk and the document lengths in memory."""

    def __init__(self, out, bits: bool):
        self.out, self.bits, self.pending, self.size = out, bits, [], 0
        self.chunks, self.ids, self.lengths, self.at = [], [], [], len(MAGIC)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        out.write(MAGIC)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _chunk(self, ids: np.ndarray) -> None:
        planes = [self.compress(p) for p in to_planes(ids, self.bits)]
        self.chunks.append([self.at, len(ids), [len(p) for p in planes]])
        for plane in planes:
            self._put(plane)

    def add(self, doc_id, data: bytes) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(data) // 4)
        self.pending.append(data)
        self.size += len(data) // 4
        if self.size >= CHUNK_IDS:
            ids = np.frombuffer(b"".join(self.pending), "<u4")
            whole = len(ids) - len(ids) % CHUNK_IDS
            for at in range(0, whole, CHUNK_IDS):
                self._chunk(ids[at:at + CHUNK_IDS])
            self.pending, self.size = [ids[whole:].tobytes()], len(ids) - whole

    def close(self, id_type: pa.DataType) -> None:
        if self.size:
            self._chunk(np.frombuffer(b"".join(self.pending), "<u4"))
        table = pa.table({"doc_id": pa.array(self.ids, id_type), "n_tokens": pa.array(self.lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        documents = [self.at, sink.getvalue().size]
        self._put(sink.getvalue().to_pybytes())
        index = json.dumps({"planes": "bit" if self.bits else "byte", "documents": documents,
                            "chunks": self.chunks}).encode()
        self._put(index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()


class TokenFileReader:
    """Reads the index of a file, then documents in order or any range of IDs."""

    def __init__(self, path: str):
        files, name = filesystem(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        self.index = json.loads(self.file.read_at(length, size - 16 - length))
        self.decompress = zstandard.ZstdDecompressor().decompress

    def chunk(self, number: int) -> np.ndarray:
        at, count, sizes = self.index["chunks"][number]
        data, planes = self.file.read_at(sum(sizes), at), []
        for size in sizes:
            planes.append(self.decompress(data[:size]))
            data = data[size:]
        return from_planes(planes, count, self.index["planes"] == "bit")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The IDs from position ``start`` up to ``stop``, reading only their chunks."""
        first = start // CHUNK_IDS
        parts = [self.chunk(k) for k in range(first, min(-(-stop // CHUNK_IDS), len(self.index["chunks"])))]
        joined = np.concatenate([np.empty(0, "<u4"), *parts])
        return joined[start - first * CHUNK_IDS:stop - first * CHUNK_IDS]

    def documents(self) -> Iterator[tuple]:
        """(doc_id, IDs) in file order; a document's chunks are read one after another."""
        at, size = self.index["documents"]
        table = pa.ipc.open_stream(self.file.read_at(size, at)).read_all()
        chunks, rest = (self.chunk(k) for k in range(len(self.index["chunks"]))), np.empty(0, "<u4")
        for doc_id, n in zip(table["doc_id"].to_pylist(), table["n_tokens"].to_pylist()):
            parts = [rest]
            have = len(rest)
            while have < n:
                parts.append(next(chunks))
                have += len(parts[-1])
            joined = parts[0] if len(parts) == 1 else np.concatenate(parts)
            yield doc_id, joined[:n]
            rest = joined[n:]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, bits: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents into files under ``folder``, in ascending ID order within and across files.

    Returns the manifest, one row per file in order: path, first_start (IDs in
    all files before it), documents and tokens. A null text counts as empty and
    has just the end ID; null IDs come first; rows that repeat an ID follow each
    other. A task that runs again writes a file of its own, and the manifest
    names only files of tasks that finished, so a lost executor leaves no trace
    in what readers see. ``folder`` is a URI or path that all executors share.
    """
    end = np.array([end_id], "<u4").tobytes()
    docs = texts(documents, id_col, text_col)
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = word_tokenizer(tokenizer_path).encode, None, f"{folder}/{uuid.uuid4().hex}.tokens"
        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    files, name = filesystem(path)
                    files.create_dir(os.path.dirname(name), recursive=True)
                    writer = TokenFileWriter(files.open_output_stream(name), bits)
                data = encode(text.as_py()) + end
                tokens += len(data) // 4
                writer.add(doc_id, data)
        if writer:
            first = writer.ids[0]
            count = len(writer.ids)
            writer.close(id_type)
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([first], id_type),
                                              "documents": [count], "tokens": [tokens]})

    id_sql = docs.schema["doc_id"].dataType.simpleString()
    files = written(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                    .mapInArrow(write, f"path string, first_id {id_sql}, documents long, tokens long"), "token-files")
    start, manifest = 0, []
    for row in files.orderBy("first_id").collect():  # one row per file
        manifest.append((row.path, start, row.documents, row.tokens))
        start += row.tokens
    return documents.sparkSession.createDataFrame(
        manifest, "path string, first_start long, documents long, tokens long")


def read_token_files(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per document from its files: doc_id, start, n_tokens and the CRC-32 of its IDs' bytes."""
    arrow = manifest.sparkSession.createDataFrame([], f"doc_id {id_type}").toArrow().schema.field(0).type

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first_start").to_pylist()):
                rows = []
                for doc_id, ids in TokenFileReader(path).documents():
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                kinds = [arrow, pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = max(1, manifest.count())
    return (manifest.select("path", "first_start").repartition(files, F.col("first_start"))
            .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of a folder as token files, read them back and list each document's place."""
    manifest = write_token_files(read_documents(spark, folder),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                 new_folder(spark, "tokens"))
    return read_token_files(manifest)
