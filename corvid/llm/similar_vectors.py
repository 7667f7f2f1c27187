"""Near-duplicate embeddings by random-hyperplane sign hashing.

Each vector gets one hash in each of several tables: the signs of its products with
random hyperplanes. Vectors that share a hash in any table are candidates if further
signs, a short sketch of each vector, differ in no more places than the threshold allows.
Connected candidates are brought together once and compared by exact cosine. Linked
vectors form components, of which the one with the smallest id stays.

Only sketches travel once for each table; the vectors do not. The hashes lengthen with
the logarithm of the number of vectors, so that a bucket keeps its expected size, and the
number of tables follows from the share of links that may be missed. Equal vectors are
compared as one; groups of any size are compared in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.llm.groups import cells, gathered, in_blocks, split_groups
from corvid.llm.storage import stored
from corvid.llm.unions import linked_sets
from corvid.session import ship_package
from corvid.sources.tables import read_table

BLOCK = 2048
#: Vectors that share a bucket by chance, on average, once hashes are longer than the least.
CHANCE_ROWS, LEAST_BITS = 1024, 8
#: Expected share of links exactly at the threshold that no table finds.
MISSED = 1e-5
#: 64-bit words of a sketch, and standard deviations by which a pair at the threshold may differ more than expected.
SKETCH_WORDS, ALLOWANCE = 3, 4.5
_SKETCH = [f"sketch{i}" for i in range(SKETCH_WORDS)]


def hash_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a hash and number of tables for so many vectors."""
    bits = min(62, max(LEAST_BITS, math.ceil(math.log2(max(vectors, 1) / CHANCE_ROWS))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def most_differences(threshold: float) -> int:
    """Signs in which the sketches of two vectors with this cosine differ, at most."""
    signs, share = 64 * SKETCH_WORDS, math.acos(threshold) / math.pi
    return math.ceil(signs * share + ALLOWANCE * math.sqrt(signs * share * (1 - share)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes with a key of their content; both null where a vector has no direction."""
    for batch in batches:
        keys, vectors = [], []
        for value in batch.column("vector"):
            vector = None
            if value.is_valid and value.values.null_count == 0:
                vector = value.values.to_numpy(zero_copy_only=False)
                wide = vector.astype(np.float64)
                norm = np.sqrt(wide @ wide) if np.isfinite(wide).all() else 0.0
                vector = vector + vector.dtype.type(0) if norm > 0 and np.isfinite(norm) else None
            vectors.append(None if vector is None else vector.tobytes())
            keys.append(None if vector is None else hashlib.blake2b(vectors[-1], digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(keys, pa.binary()), pa.array(vectors, pa.binary())], ["id", "vector_key", "vector"]
        )


def _signs(bits: int, tables: int, number: str):
    """Add the hash of each table and the words of the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = np.int64(1) << np.arange(bits, dtype=np.int64)
        for batch in batches:
            hashes, sketches = [], []
            for raw in batch.column("vector").to_pylist():
                vector = np.frombuffer(raw, number).astype(np.float64)
                if len(vector) not in planes:
                    shape = (tables * bits + 64 * SKETCH_WORDS, len(vector))
                    planes[len(vector)] = np.random.default_rng(len(vector)).standard_normal(shape)
                signs = planes[len(vector)] @ vector > 0
                hashes.append(signs[: tables * bits].reshape(tables, bits) @ weights)
                sketches.append(np.packbits(signs[tables * bits :]).view(np.int64))
            words = np.array(sketches, np.int64).reshape(-1, SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hashes, pa.list_(pa.int64())), *(pa.array(word) for word in words.T.copy())],
                [*batch.schema.names, "hashes", *_SKETCH],
            )

    return run


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """The row numbers to compare with each other, and whether they are two different sets."""
    side = cell.column("side").to_numpy()
    one, two = np.flatnonzero(side == 0), np.flatnonzero(side)
    return (one, two, True) if len(one) and len(two) else (np.arange(len(side)), np.arange(len(side)), False)


def _candidates(most: int):
    """Links that join every two nodes of a cell between which alike sketches lead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            if cell.num_rows < 2:
                continue
            nodes, (one, two, _) = cell.column("node").to_numpy(), _sides(cell)
            differ = np.zeros((len(one), len(two)), np.uint8)
            for name in _SKETCH:
                word = cell.column(name).to_numpy()
                differ += np.bitwise_count(word[one, None].view(np.uint64) ^ word[two].view(np.uint64))
            i, j = np.nonzero(differ <= most)
            links = linked_sets(len(nodes), one[i], two[j])
            yield pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])

    return run


def _confirmed(threshold: float, number: str):
    """Links by exact cosine among the ids of each cell, and how many rows each node is linked to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            ids, nodes, copies = (cell.column(name).to_numpy() for name in ("id", "node", "copies"))
            raw, (one, two, across) = cell.column("vector").to_pylist(), _sides(cell)
            if len({len(x) for x in raw}) > 1:  # a chance meeting: candidates have vectors of one length
                raise ValueError("vectors of different lengths in one group")
            vectors = np.frombuffer(b"".join(raw), number).reshape(len(ids), -1).astype(np.float64)
            vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
            alike = vectors[one] @ vectors[two].T >= threshold
            if not across:
                np.fill_diagonal(alike, False)
            counts = np.zeros(len(ids), np.int64)
            counts[one] += alike @ copies[two]
            if across:
                counts[two] += copies[one] @ alike
            i, j = np.nonzero(alike)
            links, counted = linked_sets(len(ids), one[i], two[j]), np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*[None] * len(links), *nodes[counted].tolist()], pa.int64()),
                    pa.array([*[None] * len(links), *counts[counted].tolist()], pa.int64()),
                    pa.array([*ids[links[:, 0]].tolist(), *[None] * len(counted)], pa.int64()),
                    pa.array([*ids[links[:, 1]].tolist(), *[None] * len(counted)], pa.int64()),
                ],
                ["node", "linked", "a", "b"],
            )

    return run


def similar_vector_groups(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    Returns for each row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether that is
    the row's own). A vector that is null, empty, zero or holds a null or non-finite
    component links with nothing, and so does a row without an id, which is kept. Rows
    that share an id are nodes of one name. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    read = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    number = "<f4" if read.schema["vector"].dataType.elementType.typeName() == "float" else "<f8"
    read = read.withColumn("vector", F.col("vector").cast("array<float>" if number == "<f4" else "array<double>"))
    rows = read.mapInArrow(_read, "id long, vector_key binary, vector binary")
    bits, tables = hash_shape(vectors.count(), threshold)
    classes = rows.where("id is not null and vector_key is not null").groupBy("vector_key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("vector").alias("vector")
    )
    words = ", ".join(f"{name} long" for name in _SKETCH)
    signed = classes.mapInArrow(
        _signs(bits, tables, number), f"vector_key binary, id long, copies long, vector binary, hashes array<long>, {words}"
    )
    numbered = signed.withColumns({"node": F.monotonically_increasing_id(), "width": F.length("vector")})
    hashed = stored(numbered, "similar_vectors")
    placed = hashed.select("node", "width", *_SKETCH, F.posexplode("hashes").alias("table", "hash")).select(
        "node", *_SKETCH, F.xxhash64("width", "table", "hash").alias("bucket")
    )
    # Written first, so that its size is known when the far larger table of sketches is joined with it.
    large = stored(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("group_rows")).where(f"group_rows > {BLOCK}"), "similar_vectors")
    sized = placed.join(large, "bucket", "left").withColumn("group_rows", F.coalesce("group_rows", F.lit(1)))
    alike = gathered(split_groups(sized, "bucket", "node", BLOCK)).mapInArrow(_candidates(most_differences(threshold)), "a long, b long")
    areas = stored(connected_components(alike), "similar_vectors")
    # Candidates grow with the vectors, so they are merged with them at every size.
    members = in_blocks(areas, "component", "node", BLOCK).hint("merge").join(hashed.select("node", "id", "copies", "vector"), "node")
    found = stored(gathered(members).mapInArrow(_confirmed(threshold, number), "node long, linked long, a long, b long"), "similar_vectors")
    groups = connected_components(found.where("a is not null").select("a", "b")).withColumnRenamed("node", "first_id")
    linked = found.where("node is not null").groupBy("node").agg(F.sum("linked").alias("linked"))
    described = (
        hashed.select("vector_key", "node", F.col("id").alias("first_id"), "copies")
        .join(linked, "node", "left")
        .join(groups, "first_id", "left")
        .select("vector_key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    )
    own = F.when(F.col("id").isNotNull(), F.col("vector_key"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        rows.select("id", own.alias("vector_key"))
        .join(described, "vector_key", "left")
        .select(
            F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal vectors in the whole ``embeddings`` table."""
    return similar_vector_groups(read_table(spark, root, "embeddings"))
