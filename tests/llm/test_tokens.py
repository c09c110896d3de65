"""Token operators against the tokenizer libraries, and exact round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken

from tokenizers import Tokenizer

from tripyard.llm import byte_bpe, token_files
from tripyard.llm.packing import pack_documents
from tripyard.llm.tables import new_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# made-up texts with odd characters, repeats and lengths
TEXTS = ["", " ", "Hello, world! It's 2024.", "naïve café — 中文 🙂🙂\n\n  indented\t x", "ab" * 9000, "a  b\x00c\r\nd",
         "x́ ्ि ا ل 1½²", None, "same", "same"]


def documents(spark, texts=TEXTS):
    rows = [(n, t, f"s{n % 2}" if n % 3 else None, "clash") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string")


def test_transducer_encodes_like_tiktoken():
    ranks = byte_bpe.read_ranks(RANKS)
    want = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_bpe.Codec(ranks), random.Random(3)
    parts = ["a", "the", "ing", "é", "ß", "中", "🙂", " ", "  ", "\n", "99", "!", "$$", "n", "ि", "\x00", "'s"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == want.encode_ordinary(text)
        assert codec.decode(ids) == text


def test_decoder_holds_back_unfinished_characters():
    decoder = byte_bpe.StreamingDecoder({n: bytes([n]) for n in range(256)})
    assert [decoder.feed([b]) for b in "é🙂".encode()] == ["", "é", "", "", "", "🙂"]
    assert decoder.feed([0xC3]) + decoder.finish() == "�"


def test_round_trips_hash_ids_and_text(spark):
    rows = {r.doc_id: r for r in byte_bpe.round_trips(documents(spark), RANKS).collect()}
    assert len(rows) == len(TEXTS) and rows[7].n_tokens == 0
    for n, text in enumerate(TEXTS):
        assert rows[n].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_planes_round_trip():
    ids = np.array([0, 1, 65_535, 2**32 - 1, 7], "<u4")
    for bits in (False, True):
        assert token_files.from_planes(token_files.to_planes(ids, bits), len(ids), bits).tolist() == ids.tolist()


def test_token_files_hold_every_document_in_order(spark):
    tokenizer = Tokenizer.from_file(WORDS)
    for bits in (False, True):
        folder = new_folder(spark, "tokens")
        manifest = token_files.write_token_files(documents(spark), WORDS, folder, bits=bits)
        start = 0
        for row in token_files.read_token_files(manifest).orderBy("doc_id").collect():
            ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
            want = zlib.crc32(np.array(ids, "<u4").tobytes())
            assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), want)
            start += len(ids)
    reader = token_files.TokenFileReader(manifest.first().path)
    everything = np.concatenate([ids for _, ids in reader.documents()])
    assert reader.ids(3, 9).tolist() == everything[3:9].tolist()


def test_latin_words_take_the_short_way_and_keep_their_ids():
    """Made-up words of Latin letters, signs, digits and letters that change when made small."""
    rng, tokenizer, words = random.Random(5), Tokenizer.from_file(WORDS), token_files.WordTokenizer(WORDS)
    texts = ["".join(rng.choices("aeÀéßÿŸİıſµªº'.,-ΣσςÅ\u030a \n19", k=rng.randrange(40))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    short = token_files.WordTokenizer(WORDS)
    short.tokenizer = None  # only the model is left
    assert np.frombuffer(short.encode("Élan über façade"), "<u4").tolist() == tokenizer.encode("Élan über façade", add_special_tokens=False).ids


def test_no_documents_give_no_files(spark):
    manifest = token_files.write_token_files(documents(spark).limit(0), WORDS, new_folder(spark, "tokens"))
    assert token_files.read_token_files(manifest).count() == 0


def test_packing_respects_room_sources_and_copies(spark):
    rng = random.Random(1)
    texts = ["word " * rng.randrange(1, 60) + str(n) for n in range(300)] + ["copy"] * 40 + ["long " * 250, None, ""]
    docs = documents(spark, texts)
    rows = pack_documents(docs, WORDS, capacity=64, per_source=2, lot_rows=100).collect()
    used, sources, clusters, pieces = {}, {}, {}, {}
    for r in rows:
        used.setdefault(r.bin_id, []).append((r.bin_offset, r.n_tokens))
        pieces.setdefault(r.doc_id, []).append((r.first_token, r.n_tokens))
        source = None if r.doc_id % 3 == 0 else r.doc_id % 2
        sources.setdefault((r.bin_id, source), []).append(r.doc_id)
        clusters.setdefault((r.bin_id, texts[r.doc_id] or ""), []).append(r.doc_id)
    for spans in used.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and sum(spans[-1]) <= 64
    assert max(map(len, sources.values())) <= 2 and max(map(len, clusters.values())) == 1
    tokenizer = Tokenizer.from_file(WORDS)
    for n, text in enumerate(texts):
        assert sum(k for _, k in pieces[n]) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert pack_documents(docs.limit(0), WORDS).count() == 0
