"""Quality rules on repetition, by a suffix array over the words of each text.

Neighbours in the suffix array share the longest prefixes, so a word sequence that
occurs twice shows as an interval of common prefixes. The spans of all repeated
sequences of some length are united; a text fails if they cover too much of it or if
one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import mix, text_slices, window_hashes, words
from corvid.session import ship_package
from corvid.sources.tables import read_table

#: Words from which on a repeated sequence counts.
REPEAT_WORDS = 8
#: Most of a text that repeated sequences may cover: the share usual for sequences of eight words.
MAX_COVERED = 0.12
#: Most words of one repeated sequence, and the share of a text that it may have if that is more.
MAX_REPEAT, MAX_REPEAT_SHARE = 50, 0.01
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence in order, and the common prefix length of each with the one before.

    Prefix doubling: the ranks of all spans of 1, 2, 4, ... symbols order the spans of
    twice the length. The same ranks then give the common prefixes, longest spans first.
    """
    size = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    levels = [rank]
    order = np.argsort(rank, kind="stable")
    while rank[order[-1]] < size:
        width = 1 << (len(levels) - 1)
        following = np.zeros(size, np.int64)
        following[: max(0, size - width)] = rank[width:]
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
        levels.append(rank)
    shared = np.zeros(size, np.int64)
    above, below = order[:-1], order[1:]
    for level in range(len(levels) - 1, -1, -1):
        x, y = above + shared[1:], below + shared[1:]
        fits = np.maximum(x, y) < size
        same = np.zeros(size - 1, bool)
        same[fits] = levels[level][x[fits]] == levels[level][y[fits]]
        shared[1:] += same.astype(np.int64) << level
    return order, shared


def repeats(symbols: np.ndarray, least: int) -> tuple[int, int]:
    """How many symbols lie in sequences of ``least`` or more that occur twice; the length of the longest."""
    if len(symbols) <= least:
        return 0, 0
    order, shared = suffix_array(symbols)
    length = np.zeros(len(symbols), np.int64)
    length[order] = np.maximum(shared, np.append(shared[1:], 0))
    longest = int(length.max())
    ends = np.maximum.accumulate(np.where(length >= least, np.arange(len(symbols)) + length, 0))
    return int((ends > np.arange(len(symbols))).sum()), longest if longest >= least else 0


def _repeated_starts(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Whether the window of ``size`` words from each word occurs elsewhere in the same text."""
    windows = window_hashes(hashes, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(text[: len(windows)] == text[size - 1 :]) if len(windows) else np.zeros(0, int)
    keys = mix(windows[starts] + text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found[starts[order[1:][same]]] = True
    found[starts[order[:-1][same]]] = True
    return found


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches, "text"):
        starts, ends, hashes, first = words(data, offsets)
        in_word = np.zeros(len(data) + 1, np.int8)
        in_word[starts] += 1
        np.subtract.at(in_word, ends, 1)
        characters = (np.cumsum(in_word[:-1]) > 0) & (data & 0xC0 != 0x80)
        triples = _repeated_starts(hashes, first, 3)
        covered = triples.copy()
        covered[1:] |= triples[:-1]
        covered[2:] |= triples[:-2]
        # Only a text with a repeated window of the least length can have a repeat to measure.
        long = _sums(_repeated_starts(hashes, first, REPEAT_WORDS), first)
        found = [repeats(hashes[first[i] : first[i + 1]], REPEAT_WORDS) if n else (0, 0) for i, n in enumerate(long.tolist())]
        raw = data.tobytes()
        lines = [_repeated_lines(raw[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        values = [np.diff(first), _sums(characters, offsets), _sums(_SYMBOL[data], offsets), lines, _sums(covered, first), *zip(*found)]
        yield pa.RecordBatch.from_arrays([rows.column("id"), *(pa.array(v, pa.int64()) for v in values)], ["id", *FIELDS])


def repetition_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of each text, and whether it passes.

    Words are what lies between ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in three-word windows
    that occur twice or more, ``n_covered_words`` those in longer repeated sequences.
    ``base_failed`` marks texts under 50 words or with over half of their words in
    repeated windows; ``kept`` asks besides that longer repeats keep to their limits.
    A null text has no words. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in FIELDS)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    longest = F.greatest(F.lit(MAX_REPEAT), MAX_REPEAT_SHARE * F.col("n_words"))
    within = (F.col("n_covered_words") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return (
        texts.mapInArrow(_measures, schema)
        .withColumns({"base_failed": failed, "kept": ~failed & within})
        .withColumnRenamed("id", id_column)
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict for every row of ``documents``."""
    return repetition_measures(read_table(spark, root, "documents"))
