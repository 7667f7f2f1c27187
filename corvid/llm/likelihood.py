"""Log-probability of texts under a lattice of subwords and known words.

A word can be spelled by many sequences of pieces from an existing subword vocabulary. Each
piece has a weight from its score, and the weights of all ways through a word add up by a
forward recursion in log space. The words of the training texts are further ways through
the lattice: each passes by its discounted frequency, and what the discount takes away goes
to the spellings, so that unseen words have a probability too. That of a text is the product
over its words and its end.

Every distinct word goes through the recursion once. Each text then adds up the values of
its words: the most frequent words of the corpus are at hand in every task, up to a fixed
number, and all others are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.languages import held_out
from corvid.llm.storage import stored
from corvid.session import ship_package
from corvid.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: What every occurrence-based estimate gives up to the spellings.
DISCOUNT = 0.75
#: Sums are rescaled below this value.
SMALL = 1e-100
#: Words whose values every task holds, and the most bytes of such a word.
HELD_WORDS, HELD_BYTES = 1 << 17, 64
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000


class Pieces:
    """A subword vocabulary with probabilities.

    Scores of merged pieces are negative ranks, so weights follow Zipf's law over them. Bytes,
    which spell the letters that are no piece, and the end of a text weigh as much as the last
    rank. Pieces with capital letters never occur in lower-case text and are left out.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        usable = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) or vocabulary.is_byte(i))]
        weights = {vocabulary.id_to_piece(i): 1 / (10 - vocabulary.get_score(i)) for i in usable}
        weights = {piece: weight for piece, weight in weights.items() if piece.encode().lower() == piece.encode()}
        rarest = 1 / (10 + len(ids))
        total = sum(weights.values()) + 257 * rarest
        self.rarest, self.longest = rarest / total, max(map(len, weights), default=1)
        #: Pieces with their probabilities; what only begins a piece has 0.
        self.of = dict.fromkeys((piece[:size] for piece in weights for size in range(1, len(piece))), 0.0)
        self.of.update((piece, weight / total) for piece, weight in weights.items())

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all ways to spell a word.

        The sums that lead to each place are kept relative to a logarithm that moves along
        with them, so words of any length have a result.
        """
        text, find = WORD_START + word, self.of.get
        size, moved = len(text), 0.0
        sums = [1.0] + [0.0] * size
        for at in range(size):
            here = sums[at]
            if here < SMALL:
                moved += math.log(here)
                reached = min(at + self.longest, size + 1)
                sums[at:reached] = [value / here for value in sums[at:reached]]
                here = 1.0
            if not find(text[at]):
                sums[at + 1] += here * self.rarest ** len(text[at].encode())
            for end in range(at + 1, size + 1):
                weight = find(text[at:end])
                if weight is None:
                    break
                sums[end] += here * weight
        return moved + math.log(sums[size])


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        words = list(counts[0] | counts[1])
        values = [pa.array(words, pa.binary()).cast(pa.string()), *(pa.array([own[w] for w in words], pa.int64()) for own in counts)]
        return pa.RecordBatch.from_arrays(values, ["word", "other", "trained"])

    counts = Counter(), Counter()
    for rows in batches:
        for text, train in zip(rows.column("text").to_pylist(), rows.column("train").to_pylist()):
            counts[bool(train)].update(_words(text))
            if len(counts[0]) + len(counts[1]) > COUNTED_WORDS:
                yield batch()
                counts = Counter(), Counter()
    yield batch()


def _valued(pieces: Pieces, tokens: int, distinct: int):
    """Adds to each word the log10 of its probability."""
    share = DISCOUNT * distinct / tokens if tokens else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = []
            for word, count in zip(rows.column("word").to_pylist(), rows.column("trained").to_pylist()):
                values.append(mixed(count, tokens, share, pieces.log_probability(word)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values, pa.float64())], [*rows.schema.names, "value"])

    return run


def mixed(count: int, tokens: int, share: float, spelled: float) -> float:
    """log10 of the discounted frequency of a word plus the spellings' ``share`` of its probability."""
    spelled += math.log(share)
    if not count:
        return spelled / math.log(10)
    seen = math.log((count - DISCOUNT) / tokens)
    return (max(seen, spelled) + math.log1p(math.exp(-abs(seen - spelled)))) / math.log(10)


def _summed(held: dict[bytes, tuple[int, float]]):
    """Sums over the words of each text that are at hand; the rest with their numbers of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, 512):
                part = rows.slice(start, 512)
                sums: list[tuple[int, int, float, float, list[bytes], list[int]]] = []
                for text in part.column("text").to_pylist():
                    counts = Counter(_words(text))
                    known, base, value, words, times = 0, 0.0, 0.0, [], []
                    for word, n in counts.items():
                        found = held.get(word)
                        if found is None:
                            words.append(word)
                            times.append(n)
                        else:
                            known += n * (found[0] > 0)
                            base += n * math.log10(found[0] + 1)
                            value += n * found[1]
                    sums.append((counts.total(), known, base, value, words, times))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64()))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*sums), kinds)]
                columns[4] = columns[4].cast(pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("train"), *columns], ["id", "train", "n_words", "known", "base", "value", "words", "times"]
                )

    return run


def text_likelihood(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text", model_path: str | None = None) -> DataFrame:
    """Log-probability of every text, learnt from the rows for which ``train`` holds.

    Tokens are the words between ASCII white space, with A to Z in lower case, and one end
    for each text. Returns for each row the id, ``trained`` (whether it was learnt from),
    ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 of the probability by add-one word frequencies) and ``score``
    (log10 of the probability by the lattice). A null text counts as empty and has its end
    only. Repeated rows each count and each get a result. ``model_path`` is a SentencePiece
    model; by default the one in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        pieces = Pieces(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counted = rows.select("text", "train").mapInArrow(_counted, "word string, other long, trained long")
    words = stored(counted.groupBy("word").agg(F.sum("other").alias("other"), F.sum("trained").alias("trained")), "likelihood")
    ends = rows.where("train").count()
    tokens, distinct = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    valued = stored(words.mapInArrow(_valued(pieces, tokens, distinct), "word string, other long, trained long, value double"), "likelihood")
    frequent = valued.where(F.octet_length("word") <= HELD_BYTES).orderBy(F.desc(F.col("other") + F.col("trained")), "word").limit(HELD_WORDS)
    held = {row.word.encode(): (row.trained, row.value) for row in frequent.select("word", "trained", "value").collect()}
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, train boolean, n_words long, known long, base double, value double, words array<string>, times array<long>"
    summed = stored(rows.mapInArrow(_summed(held), schema).withColumn("row", F.monotonically_increasing_id()), "likelihood")
    rest = summed.select("row", F.explode(F.arrays_zip("words", "times")).alias("of")).select("row", F.col("of.words").alias("word"), F.col("of.times").alias("n"))
    # The vocabulary grows with the texts, so it is merged with them at every size.
    joined = rest.join(valued.hint("merge"), "word").groupBy("row").agg(
        F.sum(F.when(F.col("trained") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.col("trained") + 1)).alias("more_base"), F.sum(F.col("n") * F.col("value")).alias("more_value"),
    )
    n_tokens = F.col("n_words") + 1
    end = mixed(ends, tokens, DISCOUNT * distinct / tokens if tokens else 1.0, math.log(pieces.rarest))
    plus = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return summed.join(joined, "row", "left").select(
        F.col("id").alias(id_column), F.col("train").alias("trained"), n_tokens.alias("n_tokens"),
        (plus("known", "more_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (plus("base", "more_base") + math.log10(ends + 1) - n_tokens * math.log10(tokens + distinct + 1)).alias("base_score"),
        (plus("value", "more_value") + end).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every row of ``documents``, learnt from six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return text_likelihood(docs, ~held_out(7, 2)).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
