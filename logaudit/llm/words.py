"""Hashes of words and word shingles for whole Arrow batches of texts.

Texts are handled as UTF-8 bytes with numpy, without a Python loop over words,
so that a task goes through tens of megabytes a second. A hash has 64 bits and
depends on the word alone, not on the process or the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240501)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at white space (space, tab to carriage return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of letters only; every byte of a non-ASCII character counts as one.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry than texts); null: empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch, column: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts have up to ``size`` bytes together; a longer text comes alone."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits (the finishing step of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_spans(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, start and end of every word in them, and the first word of each text (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return data, begins, ends, np.searchsorted(begins, offsets)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """The hash of every word that :func:`word_spans` found."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    lengths = ends - begins
    inside = word_bytes[data]
    place = np.flatnonzero(inside) - np.repeat(begins, lengths)
    codes = BYTE_CODES[data[inside]] * powers(BASE, int(lengths.max()))[place]
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return mix(np.add.reduceat(codes, starts))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (A-Z in lower case), and the first word of each text (one more entry than texts)."""
    data, begins, ends, first = word_spans(texts, word_bytes)
    return span_hashes(data, begins, ends, word_bytes), first


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of each text, ascending, as hashes, and where each set begins.

    A text of fewer words has one shingle, all of its words; a text without words has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    sets = []
    if len(words):
        factors = powers(SHINGLE_BASE, size + 1)[1:]
        padded = np.concatenate((words, np.zeros(size, np.uint64)))
        shingles = mix(sum(padded[i:i + len(words)] * factors[i] for i in range(size)))
    for a, n in zip(first[:-1], counts):
        if n >= size:
            sets.append(np.unique(shingles[a:a + n - size + 1]))
        elif n:
            sets.append(mix(np.array([np.sum(words[a:a + n] * factors[:n])], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), offsets.astype(np.int64)
