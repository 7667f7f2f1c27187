"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles. Minima under 128 hash
functions give twenty band keys, which find candidates, and a signature that
keeps the two low bits of each minimum. Counting equal bit pairs and correcting
for chance collisions estimates the similarity; pairs that may reach the
threshold are confirmed on the full sets. Linked documents form a group, of which
the one with the smallest id stays.

Documents with equal sets are compared as one. In a large group, all texts are first
compared with one of them, which links most; only texts that stay apart then meet the
others, in blocks, so that no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import mix, text_slices, window_hashes, words
from corvid.llm.components import connected_components
from corvid.llm.groups import around_first, around_open, cells, gathered, in_blocks, split_groups
from corvid.llm.storage import stored
from corvid.llm.unions import Unions
from corvid.session import ship_package
from corvid.sources.tables import read_table

SHINGLE_WORDS = 5
MINIMA, BANDS, BAND_ROWS = 128, 20, 6
#: Standard errors of the estimated similarity below which a pair is not confirmed.
MARGIN = 4.5
BLOCK = 512
_rng = np.random.default_rng(20240301)
_XOR = _rng.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
_TIMES = _rng.integers(0, 2**31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_TIMES = _rng.integers(0, 2**62, (1, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALT = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_LOW_PAIR = np.uint64(0x5555555555555555)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    _, _, hashes, first = words(data, offsets, lower=True)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(windows[start : end - SHINGLE_WORDS + 1])
        else:  # fewer words: all of them as one shingle; the salt keeps the lengths apart
            yield window_hashes(hashes[start:end], end - start) + np.uint64(end - start) if end > start else windows[:0]


def sketch(shingles: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed two-bit signature and the band keys of a non-empty set."""
    low = shingles.astype(np.uint32)
    minima = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        part = (low[at : at + 4096] ^ _XOR) * _TIMES
        part ^= part >> np.uint32(15)
        np.minimum(minima, part.min(1), out=minima)
    pairs = (minima & np.uint32(3)).astype(np.uint8).reshape(-1, 4)
    packed = pairs[:, 0] | pairs[:, 1] << 2 | pairs[:, 2] << 4 | pairs[:, 3] << 6
    bands = (minima[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * _BAND_TIMES).sum(1, dtype=np.uint64)
    return packed.tobytes(), mix(bands + _BAND_SALT).view(np.int64)


def may_reach(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of signatures whose estimated similarity may reach ``threshold``, most alike first.

    Each side is an array of packed signatures (one row of 64-bit words each).
    Returns row numbers on either side and the estimates.
    """
    least = threshold - MARGIN * np.sqrt((0.25 + 0.75 * threshold) * 0.75 * (1 - threshold) / MINIMA) / 0.75
    found = []
    for at in range(0, len(left), 64):
        other = np.zeros((len(left[at : at + 64]), len(right)), np.uint16)
        for k in range(left.shape[1]):
            bits = left[at : at + 64, None, k] ^ right[None, :, k]
            other += np.bitwise_count((bits | bits >> np.uint64(1)) & _LOW_PAIR)
        alike = ((1 - other / MINIMA) - 0.25) / 0.75
        i, j = np.nonzero(alike >= least)
        found.append((i + at, j, alike[i, j]))
    i, j, alike = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-alike, kind="stable")
    return i[order], j[order], alike[order]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches, "text"):
        sizes, keys, signatures, bands = [], [], [], []
        for shingles in shingle_sets(data, offsets):
            sizes.append(len(shingles))
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            signature, keys_of_bands = sketch(shingles) if len(shingles) else (None, None)
            signatures.append(signature)
            bands.append(keys_of_bands)
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_key", "signature", "bands"],
        )


def _pairs(cell: pa.Table, signatures: list[bytes], threshold: float) -> Iterator[tuple[int, int]]:
    """The candidate pairs of row numbers in a cell, most alike first."""
    packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)
    side = cell.column("side").to_numpy()
    one, two = np.flatnonzero(side == 0), np.flatnonzero(side)
    if not len(one):  # the other block is empty
        return iter(())
    i, j, _ = may_reach(packed[one], packed[two if len(two) else one], threshold)
    if len(two):
        return zip(one[i].tolist(), two[j].tolist())
    return ((x, y) for x, y in zip(i.tolist(), j.tolist()) if x < y)


def _link_batch(ids: np.ndarray, unions: Unions) -> pa.RecordBatch:
    links = unions.links()
    return pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])


def _candidate_links(threshold: float):
    """Links that join every two rows of a cell between which candidates lead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            ids = cell.column("id").to_numpy()
            unions = Unions(len(ids))
            for x, y in _pairs(cell, cell.column("signature").to_pylist(), threshold):
                unions.join(x, y)
            yield _link_batch(ids, unions)

    return run


def _confirmed_links(percent: int):
    """Links that join every two rows of a cell between which confirmed pairs lead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            ids = cell.column("id").to_numpy()
            sets: list[np.ndarray] = []
            for batch in cell.select(["text"]).to_batches():
                for _, data, offsets in text_slices(iter([batch]), "text"):
                    sets.extend(shingle_sets(data, offsets))
            unions = Unions(len(ids))
            for x, y in _pairs(cell, [sketch(x)[0] for x in sets], percent / 100):
                small, large = sorted((len(sets[x]), len(sets[y])))
                if 100 * small < percent * large or unions.find(x) == unions.find(y):
                    continue
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= percent * (small + large - shared):
                    unions.join(x, y)
            yield _link_batch(ids, unions)

    return run


def _confirmed(areas: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect what belongs together in each area of candidates."""
    # The texts of candidates are set apart once, so that later steps don't move all texts again.
    # Candidates grow with the documents, so they are merged with the texts at every size.
    texts = stored(areas.select("node").hint("merge").join(texts, F.col("node") == F.col("id")).drop("node"), "near_duplicates")

    def compared(members: DataFrame) -> DataFrame:
        rows = members.hint("merge").join(texts, F.col("node") == F.col("id")).drop("node")
        return stored(gathered(rows).mapInArrow(_confirmed_links(percent), "a long, b long"), "near_duplicates")

    sized = areas.join(areas.groupBy("component").agg(F.count(F.lit(1)).alias("group_rows")), "component")
    small, large = sized.where(F.col("group_rows") <= BLOCK), sized.where(F.col("group_rows") > BLOCK)
    found = compared(
        split_groups(small, "component", "node", BLOCK).unionByName(around_first(large, "component", "node", BLOCK))
    )
    linked = found.select(F.col("a").alias("node")).union(found.select("b")).distinct().withColumn("linked", F.lit(True))
    parts = large.join(linked, "node", "left").select(
        "component", "node", (F.col("linked").isNotNull() | (F.col("node") == F.col("component"))).alias("settled")
    )
    if parts.where("not settled").isEmpty():
        return found
    return found.union(compared(around_open(parts, "component", "node", BLOCK)))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns for each row the id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the row's own). Null and empty texts
    link with nothing. Rows that share an id are nodes of one name: each row's group is
    found by its own text, and groups that hold the same id are one. A row without an id
    has no component and is kept. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketches, "id long, n_shingles long, set_key binary, signature binary, bands array<long>"),
        "near_duplicates",
    )
    linked = sketches.where("id is not null and n_shingles > 0")
    classes = linked.groupBy("set_key").agg(F.min("id").alias("id"), F.min("signature").alias("signature"), F.min("bands").alias("bands"))
    bands = classes.select("id", "signature", F.explode("bands").alias("band"))
    candidates = gathered(in_blocks(bands, "band", "id", BLOCK)).mapInArrow(_candidate_links(percent / 100), "a long, b long")
    areas = stored(connected_components(candidates), "near_duplicates")
    same_set = classes.select("set_key", F.col("id").alias("first_id"))
    found = (
        sketches.select("id", "n_shingles", "set_key")
        .join(same_set, "set_key", "left")
        .join(connected_components(_confirmed(areas, texts, percent)), F.col("first_id") == F.col("node"), "left")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first_id", "id"))
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at 85 percent."""
    return near_duplicate_groups(read_table(spark, root, "documents"), percent=85)
