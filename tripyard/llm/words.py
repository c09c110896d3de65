"""Vectorised hashes of words, word windows and shingles of a text.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are 64 bits wide, the same in every process.
"""

import numpy as np

_BLOCK = 1 << 18
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_POSITION = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(8)], np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, _BLOCK + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them serves as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    space = np.concatenate(([True], _IS_SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def as_bytes(text: str, lower: bool = False) -> np.ndarray:
    """The UTF-8 bytes of a text; ``lower`` lower-cases A-Z and nothing else."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return _TO_LOWER[data] if lower else data


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word, from running sums over blocks of whole words, so memory stays bounded."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _BLOCK, "right")))
        block = data[begin:ends[to - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _power_table(_STEP, len(block)), out=sums[1:])
        s, e = starts[at:to] - begin, ends[at:to] - begin
        out[at:to] = (sums[e] - sums[s]) * _power_table(_BACK, len(block) + 1)[s]
        at = to
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    return mix(sum(hashes[k:k + n] * _POSITION[k] for k in range(size)))


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` lower-cased words.

    With fewer words the whole sequence counts as one; without words the set is empty.
    """
    data = as_bytes(text, lower=True)
    hashes = word_hashes(data, *word_spans(data))
    return np.unique(windows(hashes, min(size, len(hashes)) or 1))
