"""Arrow batches of text as flat byte arrays, so that work runs over many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer document is a slice of its own. Hashing takes some 50 bytes for each.
SLICE_BYTES = 1 << 20
#: Bytes of words: all but ASCII white space, or ASCII letters and what lies outside ASCII.
NOT_SPACE, LETTERS = np.ones(256, bool), np.zeros(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of at most ``limit`` text bytes (one row at least).

    Yields the rows, their texts joined as UTF-8 bytes, and the offset at which each
    text starts, with the end of the last. A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    full = lambda x: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]))
    return full(_MULTIPLIER), full(inverse)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser of the xor-shift-multiply kind)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[starts, ends)``; equal bytes give equal hashes."""
    size = 1 << max(16, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, of: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the bytes marked in ``of``: start and end of each, and where each text's words begin.

    The last array has one entry for each text and one more: text ``i`` owns the
    words from entry ``i`` to entry ``i + 1``.
    """
    inside = of[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: start, end and hash of each, and where each text's words begin."""
    starts, ends, first = word_spans(data, offsets)
    return starts, ends, span_hashes(lower_case(data) if lower else data, starts, ends), first


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (one for each start that fits)."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k : k + count]
    return mix(out)
