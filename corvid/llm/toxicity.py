"""Toxicity by compression distance.

Two Zstandard dictionaries are made from labelled texts: passages that are typical of
toxic documents, and passages typical of ordinary ones. A window of a text that compresses
better with the toxic dictionary is closer to toxic text. The differences over all windows
of a document, through a calibrated logistic curve, give its score.

Windows are far shorter than the texts that compressors are made for, and chance matches
of a few letters would drown what they share with a dictionary. Texts are therefore
compressed as overlapping sequences of six characters, each written as eight bytes of a
hash. Every letter counts, and scripts without spaces need no words. What is not a letter
counts as a space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import mix
from corvid.session import ship_package
from corvid.sources.tables import read_table

#: Characters of a sequence, and sequences of a window.
SEQUENCE, WINDOW = 6, 64
#: Characters of a text that are handled at once.
PIECE_CHARS = 1 << 18
#: Labelled documents of either class that are learnt from, at most about.
SAMPLE_ROWS = 3000
#: Standard errors by which a sequence must be more frequent in a class.
SIGNIFICANT = 4.0
_SPACE = np.uint32(32)
_FILLER = np.random.default_rng(11).integers(1, 2**63, WINDOW, dtype=np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def pieces(text: str) -> Iterator[np.ndarray]:
    """Hashes of the overlapping character sequences of a text, some at a time; none if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, _SPACE)
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    if len(codes) < 2:
        return
    codes = np.append(codes, np.full(max(0, SEQUENCE - len(codes)), _SPACE))
    for start in range(0, len(codes) - SEQUENCE + 1, PIECE_CHARS):
        piece = codes[start : start + PIECE_CHARS + SEQUENCE - 1].astype(np.uint64)
        out = np.zeros(len(piece) - SEQUENCE + 1, np.uint64)
        for at in range(SEQUENCE):
            out = (out + piece[at : at + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        yield mix(out)


def sequences(text: str) -> np.ndarray:
    """The hashes of all sequences of a text."""
    return np.concatenate([*pieces(text), _FILLER[:0]])


@dataclass
class ToxicityModel:
    """The two dictionaries and the curve from differences to scores."""

    toxic: bytes
    ordinary: bytes
    curve: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0]))

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            own = zstandard.ZstdCompressionDict(content or _FILLER[:1].tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=1)
            out.append(zstandard.ZstdCompressor(dict_data=own, level=1, write_checksum=False, write_content_size=False))
        return out

    def distances(self, text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """One, and the largest and mean number of sequences a window saves with the toxic dictionary."""
        saved = []
        for found in pieces(text):
            # Windows have equal lengths, so that short ends count too.
            raw = np.append(found, _FILLER[: -len(found) % WINDOW]).tobytes()
            for at in range(0, len(raw), 8 * WINDOW):
                ordinary, toxic = (len(c.compress(raw[at : at + 8 * WINDOW])) for c in compressors)
                saved.append(ordinary - toxic)
        return np.array([1.0, max(saved) / 8, sum(saved) / len(saved) / 8]) if saved else np.array([1.0, 0.0, 0.0])

    def score(self, distances: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(distances @ self.curve, -30, 30))))


def _document_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each sequence, sorted, and how many of the texts hold it."""
    return np.unique(np.concatenate([np.unique(sequences(x)) for x in texts]), return_counts=True)


def typical_sequences(own: tuple[np.ndarray, np.ndarray], size: int, other: tuple[np.ndarray, np.ndarray], other_size: int) -> np.ndarray:
    """Sequences that significantly more texts of one class than of the other hold, sorted.

    Classes are given by their document counts and their numbers of texts.
    """
    (codes, counts), (elsewhere, theirs) = own, other
    at = np.searchsorted(elsewhere, codes)
    found = np.where(np.append(elsewhere, np.uint64(0))[at] == codes, np.append(theirs, 0)[at], 0)
    share, rest = counts / size, (found + 0.5) / other_size
    pooled = (counts + found) / (size + other_size)
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / size + 1 / other_size))
    return codes[(share > 3 * rest) & (share - rest > SIGNIFICANT * error)]


def dictionary(texts: list[str], typical: np.ndarray) -> bytes:
    """The passages of ``texts`` made of typical sequences, the most frequent last.

    A passage is left out if more frequent ones hold all of its sequences.
    """
    passages: Counter[bytes] = Counter()
    for text in texts:
        for found in pieces(text):
            inside = np.flatnonzero(np.isin(found, typical))
            for run in np.split(inside, np.flatnonzero(np.diff(inside) > 1) + 1) if len(inside) else ():
                passages[found[run[0] : run[-1] + 1].tobytes()] += 1
    held: set[int] = set()
    out = []
    for passage, _ in sorted(passages.items(), key=lambda x: (-x[1], x[0])):
        codes = set(np.frombuffer(passage, np.uint64).tolist())
        if not codes <= held:
            held |= codes
            out.append(passage)
    return b"".join(reversed(out))


def _fit_curve(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    curve = np.zeros(distances.shape[1])
    for _ in range(30):
        found = 1 / (1 + np.exp(-np.clip(distances @ curve, -30, 30)))
        slope = distances.T @ (found - labels) + 0.1 * curve
        bend = (distances * (found * (1 - found))[:, None]).T @ distances + 0.1 * np.eye(len(curve))
        curve -= np.linalg.solve(bend, slope)
    return curve


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic (1) or ordinary (0).

    Up to about ``sample_rows`` labels of either class, chosen by a hash of the id, are
    used: two thirds for the dictionaries, the rest for the curve. A text that is repeated
    within a class counts once. Without labels of both classes, every text gets the same
    low score.
    """
    marked = labels.select(F.col(id_column), F.col("toxic").cast("int")).where(f"`{id_column}` is not null and toxic in (0, 1)")
    sizes = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b"", b"")
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, sample_rows / v)])
    lottery = F.pmod(F.xxhash64(F.lit(3), id_column), F.lit(1_000_000)) / 1_000_000
    sample = marked.where(lottery < share[F.col("toxic")]).limit(4 * sample_rows)
    texts = docs.select(id_column, "text").join(F.broadcast(sample), id_column).select("text", "toxic").where("text <> ''")
    rows = sorted({(row.toxic, row.text) for row in texts.limit(4 * sample_rows).collect()})
    rows = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))]
    by_class = {k: [text for label, text in rows if label == k] for k in (0, 1)}
    if not all(by_class.values()):
        return ToxicityModel(b"", b"")
    fit = {k: x[: max(1, len(x) * 2 // 3)] for k, x in by_class.items()}
    counts = {k: _document_counts(x) for k, x in fit.items()}
    toxic, ordinary = (
        dictionary(fit[k], typical_sequences(counts[k], len(fit[k]), counts[1 - k], len(fit[1 - k]))) for k in (1, 0)
    )
    model = ToxicityModel(toxic, ordinary)
    rest = [(text, k) for k, x in by_class.items() for text in (x[len(fit[k]) :] or x)]
    compressors = model.compressors()
    model.curve = _fit_curve(np.array([model.distances(x, compressors) for x, _ in rest]), np.array([k for _, k in rest]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row.

    The whole text counts, and equal texts get equal scores. A text that is null, empty or
    without a letter has no windows and gets the low score of a text that saves nothing.
    An input column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("toxicity")
    text_at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for rows in batches:
            scores = [model.score(model.distances(text.as_py() or "", compressors)) for text in rows.column(text_at)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], [*rows.schema.names, "toxicity"])

    return kept.mapInArrow(run, kept.limit(0).withColumn("toxicity", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from four fifths of ``labels``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit_toxicity(docs.where("not held_out"), read_table(spark, root, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
