"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbours encode to themselves. So the encoding of any prefix ends in the one
token that fits the encoding of what lies before it, and text can be read once
from left to right. The transducer follows every token that may still be under
way and names the last token of each prefix; a token is final, and emitted, once
all that is under way agrees on it.
"""

import base64
import hashlib
import os

from functools import lru_cache

import regex

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.tables import map_texts, read_documents, texts

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their merge ranks from a rank file: base64 of the bytes, a space, the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes byte strings; its states are made when a text first reaches them.

    A state is the set of tokens under way. For each possible start of the next
    token it holds the place in the vocabulary trie reached since then and the
    token that ends at that start.
    """

    SETTLE_BYTES = 4096

    def __init__(self, ranks: dict[bytes, int], max_states: int = 500_000):
        self.ranks, self.max_states, self.never = ranks, max_states, len(ranks) + 1
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.child, self.token_at, depth = {}, {}, {0: 0}
        for token, rank in ranks.items():
            node = 0
            for at, byte in enumerate(token):
                node = self.child.setdefault(node << 8 | byte, len(self.child) + 1)
                depth[node] = at + 1
            self.token_at[node] = rank
        self.depth, self.inner = depth, {key >> 8 for key in self.child}
        self.edges, self.fits = ({}, {}), {}
        self._forget()

    def _forget(self) -> None:
        start = ((0, None),)
        self.states, self.number, self.steps = [start], {start: 0}, {}

    def _grown(self, token: int, side: int) -> tuple[int, ...]:
        """The parts that stand at a token's left (0) or right (1) edge while it is merged, smallest first."""
        known = self.edges[side].get(token)
        if known is None:
            data = self.bytes_of[token]
            parts = [data[k:k + 1] for k in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, self.never), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == self.never:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            below = () if len(parts) == 1 else self._grown(self.ranks[parts[-side]], side)
            # merges never lead to some tokens; these only stand for a whole piece
            known = self.edges[side][token] = () if len(parts) > 2 or len(parts) == 2 and not below else (*below, token)
        return known

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether no merge ever joins the end of one token with the start of the next."""
        fits = self.fits.get((before, token))
        if fits is not None:
            return fits
        starts = self._grown(token, 0)
        ends = self._grown(before, 1) if before is not None else ()
        fits, i, j = bool(starts), 0, 0
        while fits and ends:
            across = self.ranks.get(self.bytes_of[ends[i]] + self.bytes_of[starts[j]], self.never)
            left = ends[i + 1] if i + 1 < len(ends) else self.never
            right = starts[j + 1] if j + 1 < len(starts) else self.never
            fits = across == self.never or across >= left or across > right
            if left == right == self.never:
                break
            i, j = (i + 1, j) if left <= right else (i, j + 1)
        self.fits[before, token] = fits
        return fits

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        alive, last = [], None
        for node, before in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if last is None and token is not None and self._follows(before, token):
                last = token
            if node in self.inner:
                alive.append((node, before))
        after = (*alive, (0, last))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        return self.number[after], last

    def _back(self, lasts: list[int], end: int) -> list[int]:
        """The places where tokens end on the way back from ``end``."""
        ends = []
        while end > 0:
            ends.append(end)
            end -= len(self.bytes_of[lasts[end - 1]])
        return ends

    def encode(self, data: bytes) -> list[int]:
        """The token IDs of one piece of text."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(self.states) > self.max_states:
            self._forget()
        ids, lasts, state, steps = [], [], 0, self.steps
        for byte in data:
            key = state << 8 | byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self._step(state, byte)
            state, last = step
            lasts.append(last)
            if len(lasts) == self.SETTLE_BYTES:
                under_way = [set(self._back(lasts, len(lasts) - self.depth[node])) for node, _ in self.states[state]]
                final = max(set.intersection(*under_way), default=0)
                ids += [lasts[end - 1] for end in reversed(self._back(lasts, final))]
                del lasts[:final]
        ids += [lasts[end - 1] for end in reversed(self._back(lasts, len(lasts)))]
        return ids


class StreamingDecoder:
    """Turns token IDs into text as they come, holding back a character until its last byte is there."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.bytes_of, self.steps, self.open = bytes_of, {}, b""

    @staticmethod
    def _open_bytes(data: bytes) -> int:
        """How many bytes at the end belong to a character that is not complete."""
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                return back if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4) else 0
            if lead < 0x80:
                return 0
        return 0

    def feed(self, ids: list[int]) -> str:
        """The text that these IDs complete; bytes that are no UTF-8 become U+FFFD."""
        out, steps, waiting = [], self.steps, self.open
        for token in ids:
            step = steps.get((waiting, token))
            if step is None:
                data = waiting + self.bytes_of[token]
                cut = len(data) - self._open_bytes(data)
                step = steps[waiting, token] = data[:cut].decode("utf-8", "replace"), data[cut:]
            text, waiting = step
            out.append(text)
        self.open = waiting
        return "".join(out)

    def finish(self) -> str:
        """What an unfinished character leaves behind."""
        rest, self.open = self.open.decode("utf-8", "replace"), b""
        return rest


class Codec:
    """Encodes and decodes whole texts; pieces seen before are looked up."""

    def __init__(self, ranks: dict[bytes, int], max_pieces: int = 500_000):
        self.transducer, self.max_pieces, self.pieces = Transducer(ranks), max_pieces, {}
        self.decoder = StreamingDecoder(self.transducer.bytes_of)
        self.split = regex.compile(SPLIT_PATTERN)

    def encode(self, text: str) -> list[int]:
        ids, pieces = [], self.pieces
        for found in self.split.finditer(text) if len(text) > 1_000_000 else self.split.findall(text):
            piece = found if isinstance(found, str) else found.group()
            known = pieces.get(piece)
            if known is None:
                known = self.transducer.encode(piece.encode())
                if len(piece) <= 64:
                    if len(pieces) >= self.max_pieces:
                        pieces.clear()
                    pieces[piece] = known
            ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.decoder.feed(ids) + self.decoder.finish()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker process and rank file."""
    return Codec(read_ranks(path))


def round_trips(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal IDs joined by commas)
    and decoded_sha256 (of the decoded bytes). A null text counts as empty and
    has no tokens. ``ranks_path`` must be readable on every executor.
    """
    def make():
        own = codec(ranks_path)

        def measure(text: str) -> tuple:
            ids = own.encode(text)
            return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(own.decode(ids).encode()).hexdigest())
        return measure

    return map_texts(texts(documents, id_col, text_col), make,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents of a folder, by the multilingual vocabulary."""
    return round_trips(read_documents(spark, folder),
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
