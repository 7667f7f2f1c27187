"""Spelling variants: words that differ by one letter, and the common form of each.

The distinct words are laid into two tries, one of the words and one of the words
spelled backwards, whose nodes are numbered. A word without one of its letters is then a
pair of numbers: the node of what stands before the gap and that of what follows it. Two
words with such a pair in common differ by one replaced letter, and a word whose own
letters split into such a pair lacks the letter of the other. So one join of integer
pairs finds exactly the words at distance one, at a cost that grows with the length of a
word, not with its square.

A trie is numbered in parts of the sorted words. Every node that words of two parts share
is a prefix of the cut between them, so the prefixes of all cuts are numbered beforehand.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corvid.llm.groups import cells
from corvid.llm.storage import stored
from corvid.session import ship_package

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A near word is the form of a word if it is so many times as frequent.
FORM_RATIO = 10
#: Words numbered by one task, about, and letters of a cut between two such parts.
PART_WORDS, CUT_LETTERS = 100_000, 64
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
_WHOLE, _SKIPPED, _LAST_OF_RUN = 0, 1, 2


def _counted(least: int):
    # In Latin-1 a letter is a byte, and bytes in lower case have A to Z lowered only.
    runs = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least).findall

    def batch(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows.column("text").to_pylist():
                counts.update(runs((text or "").encode("latin-1", "replace").lower()))
                if len(counts) > HELD_WORDS:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    return run


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of the texts with ``n``, their occurrences.

    A word is a longest run of Latin letters (A to Z and U+00C0 to U+00FF), with A to Z in
    lower case. Shorter and rarer ones are left out; null texts have none.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(text_column).alias("text")).mapInArrow(_counted(least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def shared_letters(one: str, two: str) -> int:
    """Length of the common prefix."""
    at = 0
    for at, (x, y) in enumerate(zip(one, two), 1):
        if x != y:
            return at - 1
    return at


def node_paths(words: list[str], cuts: dict[str, int], base: int) -> Iterator[list[int]]:
    """Trie nodes along each of some sorted words, from the root on, as far as other words may share them.

    ``cuts`` numbers the prefixes of the cuts between parts, other nodes count up from ``base``.
    """
    path, number = [0], base
    common = [0, *map(shared_letters, words, words[1:]), 0]
    for at, word in enumerate(words):
        path = path[: common[at] + 1]
        while len(path) <= len(word):
            node = cuts.get(word[: len(path)]) if len(path) <= CUT_LETTERS else None
            if node is None:
                if len(path) > common[at + 1]:
                    break
                node = number = number + 1
            path.append(node)
        yield path


def _cuts(words: DataFrame, parts: int, count: int) -> list[list[str]]:
    """Strings that part the words, and the words spelled backwards, into about equal numbers."""
    lottery = F.pmod(F.xxhash64(F.lit(17), "word"), F.lit(1_000_000)) / 1_000_000
    ends = [F.substring("word", 1, CUT_LETTERS), F.reverse(F.substring("word", -CUT_LETTERS, CUT_LETTERS))]
    drawn = words.where(lottery < 50 * parts / max(count, 1)).select(*ends).limit(100 * parts).collect()
    columns = [sorted({row[side] for row in drawn}) for side in (0, 1)]
    return [[x[len(x) * i // parts] for i in range(1, parts)] if x else [] for x in columns]


def _placed(cuts: list[list[str]]):
    """Each word as it is (side 0) and backwards (side 1), with the part of its trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words = rows.column("word").to_pylist()
            for side, spelled in ((0, words), (1, [word[::-1] for word in words])):
                cell = [2 * bisect_right(cuts[side], word) + side for word in spelled]
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(spelled, pa.string()), rows.column("n")], ["cell", "spelled", "n"])

    return run


def _numbered(cuts: list[list[str]]):
    """The trie nodes of each word; its number (``id``) on side 0 follows the order of the words."""
    known: list[dict[str, int]] = []
    for side in cuts:
        prefixes = dict.fromkeys(cut[:size] for cut in side for size in range(1, len(cut) + 1))
        known.append({prefix: number for number, prefix in enumerate(prefixes, 1)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            part, side = divmod(cell.column("cell")[0].as_py(), 2)
            spelled = cell.column("spelled").to_pylist()
            base = part + 1 << 36
            nodes = pa.array(node_paths(spelled, known[side], base), pa.list_(pa.int64()))
            words = spelled if side == 0 else [word[::-1] for word in spelled]
            ids = pa.array(range(base, base + len(words)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([side] * len(words), pa.int32()), pa.array(words, pa.string()), ids, cell.column("n").combine_chunks(), nodes],
                ["side", "word", "id", "n", "nodes"],
            )

    return run


def node_pairs(word: str, before: list[int], after: list[int]) -> Iterator[tuple[int, int, int]]:
    """Pairs of nodes whose letters make up the word, or the word without one letter.

    Leaving out any letter of a run of equal ones gives the same word, so the last is marked.
    """
    size = len(word)
    for at in range(max(0, size - len(after) + 1), min(len(before), size + 1)):
        yield before[at], after[size - at], _WHOLE
    for at in range(max(0, size - len(after)), min(len(before), size)):
        last = at + 1 == size or word[at] != word[at + 1]
        yield before[at], after[size - 1 - at], _LAST_OF_RUN if last else _SKIPPED


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        columns = [rows.column(name).to_pylist() for name in ("word", "before", "after", "id", "n")]
        found = [(*pair, number, n) for word, before, after, number, n in zip(*columns) for pair in node_pairs(word, before, after)]
        values = zip(*found) if found else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(values, kinds)], ["prefix", "suffix", "kind", "id", "n"])


def _near(pairs: DataFrame) -> DataFrame:
    """For each word number with near words: how many, and the most frequent of them (``best``).

    Words that share a pair differ in one letter, so a pair has no more words than there are letters.
    """
    same = W.partitionBy("prefix", "suffix")
    ranked = same.orderBy(F.desc("n"), "id").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    entry = F.struct("n", (-F.col("id")).alias("order"))
    met = pairs.withColumns({
        "words": F.count(F.lit(1)).over(same),
        "whole": F.count_if(F.col("kind") == _WHOLE).over(same),
        "marked": F.count_if(F.col("kind") == _LAST_OF_RUN).over(same),
        "first": F.first(entry).over(ranked),
        "second": F.nth_value(entry, 2).over(ranked),
    }).where("words > 1")
    replaced = F.col("words") - F.col("whole") - 1
    count = F.when(F.col("kind") == _WHOLE, F.col("marked")).when(F.col("kind") == _SKIPPED, replaced).otherwise(replaced + F.col("whole"))
    other = F.when(F.col("first.order") == -F.col("id"), F.col("second")).otherwise(F.col("first"))
    return met.groupBy("id").agg(F.sum(count).alias("n_near"), F.max(other).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from each word that has one. Forms grow more frequent, so chains are short."""
    roots = stored(forms.select("id", F.col("form_id").alias("root_id")), "variants")
    while True:
        onward = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        moved = stored(roots.join(onward, "root_id", "left"), "variants")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("id", F.coalesce("further", "root_id").alias("root_id"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Near words and the common form of each row of ``words`` (``word``, ``n``).

    Words must be distinct and not null; other columns are ignored. Two are near if one
    inserted, deleted or replaced code point turns one into the other. Returns ``word``,
    ``form`` (the near word of largest ``n``, the first in code-point order among equals,
    if that is ten times the word's own; else null), ``root`` (the last word when forms
    are followed, the word itself without one), ``n``, ``n_near`` and ``form_n``.
    """
    ship_package(words.sparkSession)
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "variants")
    count = words.count()
    cuts = _cuts(words, count // PART_WORDS + 1, count)
    placed = words.mapInArrow(_placed(cuts), "cell long, spelled string, n long").repartition("cell").sortWithinPartitions("cell", "spelled")
    nodes = stored(placed.mapInArrow(_numbered(cuts), "side int, word string, id long, n long, nodes array<long>"), "variants")
    forward = nodes.where("side = 0").select("word", "id", "n", F.col("nodes").alias("before"))
    both = forward.join(nodes.where("side = 1").select("word", F.col("nodes").alias("after")), "word")
    near = stored(_near(both.mapInArrow(_paired, "prefix long, suffix long, kind int, id long, n long")), "variants")
    numbered = nodes.where("side = 0").select("id", "word", "n")
    described = numbered.join(near, "id", "left")
    is_form = F.col("best.n") >= FORM_RATIO * F.col("n")
    forms = stored(
        described.where(is_form).select("id", (-F.col("best.order")).alias("form_id"), F.col("best.n").alias("form_n")), "variants"
    )
    named = lambda name: numbered.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    found = forms.join(_roots(forms), "id").join(named("form"), "form_id").join(named("root"), "root_id")
    return described.join(found.select("id", "form", "form_n", "root"), "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
