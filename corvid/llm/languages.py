"""Language identification by sparse multinomial logistic regression.

Features are lower-case character n-grams of one to three characters, hashed into a
fixed number of slots and weighted by TF-IDF. Document frequencies come from every
labelled document. The weights are fitted on a bounded sample by follow-the-regularised-
leader steps with L1 and L2 penalties, and a temperature fitted on the part of the
sample that the weights have not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import ship_package
from corvid.sources.tables import read_table

SLOTS = 1 << 15
#: Labelled documents, all languages together, on which the weights are fitted.
SAMPLE_ROWS = 3000
#: Labels that are learnt, the most frequent first; each takes half a megabyte of weights.
MAX_LANGUAGES = 1000
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of the n-grams of a text, and how often those of each slot occur."""
    one = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(SLOTS, np.int64)
    grams = one.copy()
    for size in (1, 2, 3):
        if len(one) < size:
            break
        if size > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + one[size - 1 :]
        counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=SLOTS)
    slots = np.flatnonzero(counts).astype(np.uint16)
    return slots, counts[slots].astype(np.uint32)


@dataclass
class LanguageModel:
    """Fitted weights (a row for each slot and one for the intercept) and what they need."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, slots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.log1p(counts) * self.idf[slots]
        return np.append(slots.astype(np.int32), np.int32(SLOTS)), np.append(values / max(np.sqrt(values @ values), 1e-12), 1.0)

    def probabilities(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        slots, values = self.features(slots, counts)
        return softmax(values @ self.weights[slots] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = self.probabilities(*ngram_counts(text))
        best = int(found.argmax())
        return self.languages[best], float(found[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.01, epochs: int = 3,
) -> np.ndarray:
    """Follow-the-regularised-leader with per-weight rates; ``rows`` are slots, values and class."""
    pull, squares = np.zeros((SLOTS + 1, classes)), np.zeros((SLOTS + 1, classes))

    def current(slots: np.ndarray) -> np.ndarray:
        z, n = pull[slots], squares[slots]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for at in order.permutation(len(rows)):
            slots, values, label = rows[at]
            weights = current(slots)
            error = softmax(values @ weights)
            error[label] -= 1
            slope = values[:, None] * error
            seen = squares[slots]
            pull[slots] += slope - (np.sqrt(seen + slope * slope) - np.sqrt(seen)) / rate * weights
            squares[slots] = seen + slope * slope
    return current(np.arange(SLOTS + 1))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot, in how many of the texts of this task it occurs."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch.column("text"):  # one at a time: a list would hold all texts again
            total[ngram_counts(text.as_py())[0]] += 1
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "documents"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labels with the slots and counts of their texts."""
    for batch in batches:
        slots, counts = [], []
        for text in batch.column("text"):
            for column, values in zip((slots, counts), ngram_counts(text.as_py())):
                column.append(values.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(slots, pa.binary()), pa.array(counts, pa.binary())], ["label", "slots", "counts"]
        )


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Fit on a table with ``text`` and ``label``; rows where either is null teach nothing.

    Each language gives up to about its equal share of ``sample_rows``, chosen by a hash
    of the text. Of more than ``max_languages`` labels, the most frequent are learnt (ties:
    the first in order). Repeated rows count each time. Without usable rows, the model calls
    every text unknown.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", "label").where("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_languages).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(SLOTS), np.zeros((SLOTS + 1, 0)))
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, sample_rows / len(sizes) / v)])
    lottery = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(lottery < share[F.col("label")]).mapInArrow(_counted, "label string, slots binary, counts binary")
    frequent = rows.mapInArrow(_frequencies, "slot long, documents long").groupBy("slot").agg(F.sum("documents").alias("documents"))
    documents = np.zeros(SLOTS)
    for row in frequent.collect():  # one row for each slot at most
        documents[row.slot] = row.documents
    model = LanguageModel(languages, np.log((1 + sum(sizes.values())) / (1 + documents)) + 1, np.zeros(0))
    examples = []
    for row in sample.limit(2 * sample_rows).collect():
        examples.append((np.frombuffer(row.slots, np.uint16), np.frombuffer(row.counts, np.uint32), languages.index(row.label)))
    examples = [examples[i] for i in np.random.default_rng(3).permutation(len(examples))]
    fitted = examples[: -max(1, len(examples) // 5)] or examples
    model.weights = fit_weights([(*model.features(slots, counts), label) for slots, counts, label in fitted], len(languages))
    unseen = examples[-max(1, len(examples) // 5) :]
    scores = []
    for slots, counts, label in unseen:
        slots, values = model.features(slots, counts)
        scores.append((values @ model.weights[slots], label))
    losses = {t: -sum(np.log(max(softmax(s / t)[k], 1e-300)) for s, k in scores) for t in np.geomspace(0.05, 20, 60).tolist()}
    model.temperature = min(losses, key=losses.__getitem__)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (its probability) to every row.

    A text that is null, empty or without a letter is ``und`` with score 0. Input
    columns of these two names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("lang_pred", "lang_score")
    text_at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(text_at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    schema = kept.limit(0).withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return kept.mapInArrow(run, schema)


def held_out(parts: int, part: int):
    """Whether a document is kept from learning: the checksum of its id leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each of ``documents``, learnt from the labels of three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(4, 2))
    model = fit_language_model(docs.where("not held_out").withColumnRenamed("lang", "label"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )
