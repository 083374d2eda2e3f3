"""Word and shingle hashes of many texts at once, with numpy.

Texts are handled as UTF-8 bytes in slices of a few megabytes.  A word's hash
is a polynomial over its bytes, read off one running sum per slice, so the cost
is a handful of array passes however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into pieces of about `max_bytes` of text.

    Yields each piece with its texts' bytes and offsets; a null text is empty.
    """
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
        first = last


def word_hashes_and_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and each text's first word as an index.

    Words are runs without ASCII white space; A-Z count as a-z.
    """
    solid = ~_SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    start[inner] = solid[inner]
    end = solid.copy()
    end[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    end[last] = solid[last]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of `width` words, sorted, and their offsets.

    A text of fewer words has its whole sequence as one shingle; a text without
    words has none.
    """
    words, _, first = word_hashes_and_starts(data, offsets)
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(sizes)])
    begin = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], sizes)
    length = np.repeat(np.minimum(counts, width), sizes)
    joined = length.astype(np.uint64)
    for step in range(width):
        has = step < length
        word = words[np.minimum(begin + step, max(len(words) - 1, 0))] if len(words) else words
        joined = np.where(has, mix(joined * np.uint64(_BASE) + word), joined)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo > 1:
            joined[lo:hi].sort()
    new = np.ones(len(joined), bool)
    new[1:] = joined[1:] != joined[:-1]
    new[at[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return joined[new], kept[at]


def set_keys(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set of hashes, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(_BASE)), dtype=np.uint64)])
    return mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64))
