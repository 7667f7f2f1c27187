"""Phrases whose words belong together, by best-first growth with bounds.

The score of a phrase compares its count with the counts of the two parts of its weakest
cut. A phrase is never more frequent than what follows its first word, so the count of
that word alone bounds the scores of all phrases that begin with it. Words with the best
bounds are grown first, by one word at a time and only from phrases that are frequent
enough. Once every language has as many surviving phrases as are asked for, words whose
bound lies below the last of them need no growth; equal bounds are still followed.

Rare words can't be part of a phrase, so the corpus is rewritten once as runs of frequent
words, each a 64-bit number, and every step counts over those. Which words and phrases are
to be grown travels with the tasks as a bit filter of bounded size; what passes it by
chance is counted in vain, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corvid.llm.batches import mix
from corvid.llm.storage import stored
from corvid.session import ship_package
from corvid.sources.tables import read_table

MOST_WORDS = 5
UNKNOWN = "und"
#: First words are grown in this order of bounds: those of at least so much, then the rest.
BOUNDS = (100_000, 0)
#: Bits of a filter for each key that it holds, and at most.
FILTER_BITS, MOST_FILTER_BITS = 16, 1 << 27
#: Distinct words that a task counts before it passes them on; words whose numbers it remembers.
COUNTED_WORDS = 150_000
#: Frequent words of one slice of the corpus that are counted at once.
SLICE_WORDS = 1 << 17
_ENDS = b".,;:!?\n\x0b\x0c\r"
_AS_SPACE, _AS_STOP = (bytes.maketrans(_ENDS, one * len(_ENDS)) for one in (b" ", b"."))
_TIMES = np.uint64(0xD6E8FEB86659FD93)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(lang: str) -> pa.RecordBatch:
        own = counts.pop(lang)
        words = pa.array(own.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), words, pa.array(own.values(), pa.int64())], ["lang", "word", "n"])

    counts: dict[str, Counter] = {}
    for rows in batches:
        for text, lang in zip(rows.column("text").to_pylist(), rows.column("lang").to_pylist()):
            counts.setdefault(lang, Counter()).update(_lower(text).translate(_AS_SPACE).split())
            if len(counts[lang]) * len(counts) > COUNTED_WORDS:
                yield batch(lang)
        while len(counts) > 1000:
            yield batch(next(iter(counts)))
    for lang in list(counts):
        yield batch(lang)


def word_coder(lang: str) -> Callable[[bytes], int]:
    """Gives the words of a language their numbers; zero stands for the end of a run."""
    key = hashlib.md5(lang.encode()).digest()
    return lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8, key=key).digest(), "little", signed=True) or 1


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        coder = lru_cache(1000)(word_coder)
        codes = [coder(lang)(word.encode()) for lang, word in zip(rows.column("lang").to_pylist(), rows.column("word").to_pylist())]
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(codes, pa.int64())], [*rows.schema.names, "code"])


class _Codes(dict):
    """Numbers of the words of one language; zero for those that a filter doesn't hold."""

    def __init__(self, lang: str, frequent: np.ndarray) -> None:
        self.code, self.bits = word_coder(lang), memoryview(frequent.view(np.uint8))
        self.slots = len(self.bits) * 8 - 1
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        code = self.code(word)
        slot = code & self.slots
        self[word] = code = code if self.bits[slot >> 3] >> (slot & 7) & 1 else 0
        return code


def _runs(frequent: np.ndarray):
    """Each text as the numbers of its frequent words, with a zero between runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _Codes] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows, found = batch.slice(at, 512), []
                for text, lang in zip(rows.column("text").to_pylist(), rows.column("lang").to_pylist()):
                    if sum(map(len, known.values())) > COUNTED_WORDS:
                        known.clear()
                    codes = known.get(lang) or known.setdefault(lang, _Codes(lang, frequent))
                    codes = np.fromiter(map(codes.__getitem__, _lower(text).translate(_AS_STOP).replace(b".", b" . ").split()), np.int64)
                    found.append(codes[(codes != 0) | np.append(codes[1:] != 0, False)])
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["codes"])

    return run


def phrase_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for the phrase of ``size`` words at each place that has so many after it."""
    codes = codes.view(np.uint64)
    count = max(0, len(codes) - size + 1)
    keys = codes[:count].copy()
    for k in range(1, size):
        keys = mix(keys * _TIMES + codes[k : k + count])
    return keys


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter holds each key, or another that looks alike."""
    slots = keys & np.uint64(len(bits) * 64 - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each phrase."""
    for rows in batches:
        phrases = rows.column("codes")
        flat, lengths = phrases.flatten().to_numpy(), np.diff(phrases.offsets.to_numpy())
        keys, starts = np.zeros(len(lengths), np.uint64), np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            keys[lengths == length] = phrase_keys(flat, length)[starts[lengths == length]]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit filter that holds the column ``key`` of a table. Its size is bounded, so a full one only saves less."""
    size, count = 1 << 16, keys.count()
    while size < min(MOST_FILTER_BITS, FILTER_BITS * count):
        size *= 2
    slots = keys.select(F.col("key").bitwiseAND(F.lit(size - 1)).alias("slot"))
    bit = F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(bit).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Runs of many texts as one array, with a gap between texts."""
    gap, waiting, held = np.zeros(MOST_WORDS, np.int64), [], 0
    for rows in batches:
        for codes in rows.column("codes"):
            own = codes.values.to_numpy()
            waiting += [gap, own]
            held += len(own)
            if held > SLICE_WORDS:
                yield np.concatenate([*waiting, gap])
                waiting, held = [], 0
    if waiting:
        yield np.concatenate([*waiting, gap])


def _places(codes: np.ndarray, size: int) -> np.ndarray:
    """Where so many words follow each other in one run."""
    before = np.concatenate([[0], np.cumsum(codes == 0)])
    return np.flatnonzero(before[size:] == before[:-size])


def _grown(size: int, begins: np.ndarray):
    """Counts, by key only, of the phrases whose beginning (all but the last word) a filter holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _slices(batches):
            places = _places(codes, size)
            places = places[holds(begins, phrase_keys(codes, size - 1)[places])]
            keys, counts = np.unique(phrase_keys(codes, size)[places].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    return run


def _phrases(sizes: range, wanted: np.ndarray):
    """Counts of the phrases that a filter holds.

    ``before`` and ``after`` tell the neighbour that all occurrences share; zero if there is none.
    """

    def counted(codes: np.ndarray, size: int) -> pa.RecordBatch | None:
        places = _places(codes, size)
        keys = phrase_keys(codes, size)[places]
        places, keys = places[chosen := holds(wanted, keys)], keys[chosen]
        if not len(keys):
            return None
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        around = []
        for side in (codes[places - 1], codes[places + size]):
            low, high = np.minimum.reduceat(side, first), np.maximum.reduceat(side, first)
            around.append(pa.array(np.where(low == high, low, 0)))
        words = codes[places[first][:, None] + np.arange(size)].ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, size, dtype=np.int32)), pa.array(words))
        return pa.RecordBatch.from_arrays([lists, pa.array(np.diff(np.append(first, len(keys)))), *around], ["codes", "n", "before", "after"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _slices(batches):
            yield from filter(None, (counted(codes, size) for size in sizes))

    return run


def _frequent(runs: DataFrame, least: int, sizes: range, wanted: DataFrame) -> DataFrame:
    """Phrases with a key in ``wanted`` that occur ``least`` times or more. ``lone`` is false if a longer one is as frequent."""
    found = runs.mapInArrow(_phrases(sizes, key_filter(wanted)), "codes array<long>, n long, before long, after long")
    sides = [f(name).alias(f"{f.__name__}_{name}") for name in ("before", "after") for f in (F.min, F.max)]
    always = [(F.col(f"min_{name}") == F.col(f"max_{name}")) & (F.col(f"min_{name}") != 0) for name in ("before", "after")]
    counts = found.groupBy("codes").agg(F.sum("n").alias("n"), *sides).where(F.col("n") >= least)
    lone = (F.size("codes") == MOST_WORDS) | ~(always[0] | always[1])
    return stored(counts.select("codes", "n", lone.alias("lone")), "collocations")


def _longer(runs: DataFrame, least: int, size: int, begins: DataFrame) -> DataFrame:
    """Frequent phrases of ``size`` words that begin with those of ``begins``.

    Most phrases are rare, so a first pass counts no more than their keys. The second
    counts the phrases themselves, but only where a key is frequent.
    """
    keys = runs.mapInArrow(_grown(size, key_filter(begins.mapInArrow(_keys, "key long"))), "key long, n long")
    frequent = stored(keys.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"), "collocations")
    return _frequent(runs, least, range(size, size + 1), frequent)


def _scored(phrases: DataFrame, counts: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their language and weakest cut: ``l``, ``r`` and ``score``."""
    whole = lambda name: F.col(name).cast("decimal(15,0)")
    k = F.explode(F.sequence(F.lit(1), F.size("codes") - 1))
    cuts = phrases.where("lone").select("codes", F.col("n").alias("a"), k.alias("k")).withColumns(
        {"first": F.slice("codes", 1, F.col("k")), "rest": F.slice("codes", F.col("k") + 1, F.size("codes"))}
    )
    left, right = (counts.select(F.col("codes").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    langs = words.select(F.col("code").alias("start"), "lang", "total")
    met = cuts.join(left, "first").join(right, "rest").withColumn("start", F.element_at("codes", 1)).join(langs, "start")
    score = met.withColumn("scaled", F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("total")).withColumn("parts", whole("l") * whole("r"))
    weakest = F.min(F.struct(F.expr("scaled div parts").alias("score"), "k", "l", "r")).alias("cut")
    return score.groupBy("codes", "a", "lang", "total").agg(weakest).select("codes", "lang", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocations(
    docs: DataFrame, most: int = 2000, least: int = 100, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language.

    Texts, with A to Z in lower case, are cut at ``.,;:!?`` and line ends; words lie between
    blanks and tabs. A phrase needs ``least`` occurrences (``a``). With ``l`` and ``r``, the
    counts of the two parts of a cut, and ``n``, all words of the language, it scores
    1000 * a * n / (l * r), rounded down, at its weakest cut (the first among equals). It is
    left out if a longer one is as frequent. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``, best first, then the most frequent, then by the bytes
    of the phrase. A null language is ``und``; null texts have no words; repeated rows count.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    counted = stored(texts.mapInArrow(_counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "collocations")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    coded = counted.where(F.col("n") >= least).join(totals, "lang").mapInArrow(_coded, "lang string, word string, n long, total long, code long")
    words = stored(coded.withColumn("codes", F.array("code")), "collocations")
    runs = stored(texts.mapInArrow(_runs(key_filter(words.withColumnRenamed("code", "key"))), "codes array<long>").where("size(codes) > 1"), "collocations")
    counts, scored = words.select("codes", "n"), None
    bound, above = F.expr("(1000 * cast(total as decimal(15,0))) div n"), F.lit(None).cast("long")
    ungrown = words.withColumn("bound", bound)
    for lowest in BOUNDS:
        if scored is not None:  # the score that a phrase needs by now, in each language that has enough of them
            best = W.partitionBy("lang").orderBy(F.desc("score"))
            needed = scored.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") == most)
            ungrown = ungrown.join(needed.select("lang", F.col("score").alias("needed")), "lang", "left").where("needed is null or bound >= needed")
        begins = ungrown.where((F.col("bound") >= lowest) & (F.coalesce(F.col("bound") < above, F.lit(True))))
        above, grown = F.lit(lowest), []
        for size in range(2, MOST_WORDS + 1):
            if begins.isEmpty():
                break
            begins = _longer(runs, least, size, begins.select("codes"))
            grown.append(begins)
        if not grown:
            continue
        phrases = grown[0]
        for more in grown[1:]:
            phrases = phrases.union(more)
        counts = counts.union(phrases.select("codes", "n"))
        ends = phrases.where("lone").select(F.explode(F.transform(F.sequence(F.lit(1), F.size("codes") - 1), lambda k: F.slice("codes", k + 1, MOST_WORDS))).alias("codes"))
        missing = stored(ends.distinct().join(counts, "codes", "left_anti"), "collocations")
        counts = stored(counts.union(_frequent(runs, least, range(2, MOST_WORDS), missing.mapInArrow(_keys, "key long")).select("codes", "n")).distinct(), "collocations")
        found = stored(_scored(phrases, counts, words), "collocations")
        scored = found if scored is None else scored.union(found).distinct()  # a filter may have let a later word through
        ungrown = ungrown.drop("needed")
    if scored is None:
        scored = _scored(words.limit(0).select("codes", "n", F.lit(True).alias("lone")), counts, words)
    order = [F.desc("score"), F.desc("a")]
    top = scored.withColumn("place", F.rank().over(W.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most)
    spelled = top.select("codes", F.posexplode("codes").alias("at", "code")).join(words.select("code", "word"), "code").groupBy("codes").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    ranked = F.row_number().over(W.partitionBy("lang").orderBy(*order, "phrase"))
    return top.join(spelled, "codes").withColumn("rank", ranked.cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in the whole ``documents`` table."""
    return collocations(read_table(spark, root, "documents"))
