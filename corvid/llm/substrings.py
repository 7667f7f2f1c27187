"""Removal of byte strings that an earlier document holds too.

Sparse suffix arrays stand for the text. Of the 24-byte strings in each 50-byte window,
the one with the lowest hash is its anchor, so equal windows have equal anchors, and a
suffix is entered for each anchor only. A batch of text gets its suffixes in order; each
part of the key space merges batches into a family of levels that grow geometrically,
and finds the suffixes that more than one document holds.

Consecutive windows with one anchor are a run. A run whose bytes all occur in a document
with a smaller id is removed. Where runs share the anchor but not all of their bytes, at
the edges of common passages, a second round compares their windows one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import span_hashes, text_slices
from corvid.llm.groups import cells, gathered
from corvid.llm.storage import stored
from corvid.session import ship_package
from corvid.sources.tables import read_table

#: Bytes of a string that may not repeat, and of the anchors within it.
WINDOW, ANCHOR = 50, 24
#: Bytes of text for which one part of the key space is made.
PART_BYTES = 8 << 20
#: Bytes of text in which runs are looked for at once, so that the arrays for each byte stay small.
PIECE_BYTES = 1 << 20
_LAST_ID = np.iinfo(np.int64).max
_FOUND = "row long, covered binary, open binary"
_TYPES = (np.uint64, np.uint64, np.uint32, np.uint32, np.uint8, np.int64, np.int64)


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays of the types of an index entry, compressed."""
    head = np.array([len(x) for x in arrays], np.int64).tobytes()
    return zstandard.compress(head + b"".join(x.astype(t).tobytes() for x, t in zip(arrays, _TYPES)), 1)


def _unpack(packed: bytes) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(packed), 8 * len(_TYPES), []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(_TYPES)).tolist(), _TYPES):
        out.append(np.frombuffer(raw, kind, size, at))
        at += out[-1].nbytes
    return out


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first and last window start, and the anchor's hash."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, at, at + ANCHOR)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # the first of equals wins
    width, whole = 1, WINDOW - ANCHOR + 1
    while 2 * width <= whole:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[whole - width : whole - width + count])
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(data) + 2, np.int32)  # windows that fit into their document
    fits = np.diff(offsets) >= WINDOW
    np.add.at(change, offsets[:-1][fits], 1)
    np.add.at(change, offsets[1:][fits] - WINDOW + 1, -1)
    inside = np.cumsum(change)[:count] > 0
    joined = np.zeros(count + 1, bool)
    joined[1:count] = inside[1:] & inside[:-1] & (anchor[1:] == anchor[:-1])
    first = np.flatnonzero(inside & ~joined[:-1])
    last = np.flatnonzero(inside & ~joined[1:])
    return first, last, hashes[anchor[first]]


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``window_runs`` over a few documents at a time."""
    found, row = [window_runs(data[:0], offsets[:1])], 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        first, last, hashes = window_runs(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        found.append((first + offsets[row], last + offsets[row], hashes))
        row = end
    return tuple(np.concatenate(x) for x in zip(*found))


class Levels:
    """Sorted batches of hashes that merge while they are of like size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.levels.append((hashes[order], order + self.size))
        self.size += len(hashes)
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()

    def _merge(self) -> None:
        (a, x), (b, y) = self.levels.pop(-2), self.levels.pop()
        place = np.arange(len(b)) + np.searchsorted(a, b, "right")
        old = np.ones(len(a) + len(b), bool)
        old[place] = False
        hashes, numbers = np.empty(len(old), a.dtype), np.empty(len(old), np.int64)
        hashes[place], numbers[place], hashes[old], numbers[old] = b, y, a, x
        self.levels.append((hashes, numbers))

    def repeated(self) -> np.ndarray:
        """Entry numbers whose hash another entry has."""
        while len(self.levels) > 1:
            self._merge()
        if not self.levels:
            return np.zeros(0, np.int64)
        hashes, numbers = self.levels[0]
        same = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        return numbers[same[1:] | same[:-1]]


def _by_row(rows: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Spans of each row as bytes; spans that touch are joined."""
    if not len(rows):
        return
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    shift = rows.astype(np.int64) << 33  # rows one after the other, so that one pass joins the spans of all
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate([[True], (starts + shift)[1:] > reach[:-1]])
    last = np.concatenate([new[1:], [True]])
    spans = np.stack([starts[new], (reach - shift)[last]], 1).astype(np.uint32)
    owner = rows[new]
    cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
    for a, b in zip(cuts, cuts[1:]):
        yield int(keys[owner[a]]), spans[a:b].tobytes()


def _found_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], ["row", "covered", "open"]
    )


def _entries(parts: int, hashes, contexts, rows, starts, lengths, ids, keys) -> Iterator[tuple]:
    """One packed batch of index entries for each part of the key space that has any."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[number] : cuts[number + 1]]
        used, local = np.unique(rows[own], return_inverse=True)
        yield number, None, _pack([hashes[own], contexts[own], local, starts[own], lengths[own], ids[used], keys[used]])


def _cell_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())], ["cell", "row", "packed"]
    )


def _ids(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows.column("id").fill_null(int(_LAST_ID)).to_numpy(), rows.column("row").to_numpy()


def _index_runs(parts: int) -> Callable:
    """Enter the runs of each batch. Of equal runs in a batch, only the smallest id is entered; the rest are covered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            ids, keys = _ids(batch)
            first, last, hashes = _runs(data, offsets)
            content = span_hashes(data, first, last + WINDOW)
            rows = np.searchsorted(offsets, first, "right") - 1
            order = np.lexsort((ids[rows], content))
            new = np.concatenate([[True], content[order][1:] != content[order][:-1]])[: len(order)]
            smallest = ids[rows[order]][new][np.cumsum(new) - 1] if len(order) else ids[:0]
            covered = np.zeros(len(first), bool)
            covered[order] = ids[rows[order]] > smallest
            starts, left = first - offsets[rows], ~covered
            out = list(_entries(parts, hashes[left], content[left], rows[left], starts[left], (last - first)[left], ids, keys))
            ends = starts + last - first + WINDOW
            out += [(key % parts, key, spans) for key, spans in _by_row(rows[covered], keys, starts[covered], ends[covered])]
            yield _cell_batch(out)

    return run


def _index_windows(parts: int) -> Callable:
    """Enter each window of the runs that are still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            ids, keys = _ids(batch)
            rows, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, spans in enumerate(batch.column("open").to_pylist()):
                for raw in spans:
                    for start, end in np.frombuffer(raw, np.uint32).reshape(-1, 2).tolist():
                        starts.append(np.arange(start, end - WINDOW + 1))
                        rows.append(np.full(len(starts[-1]), row))
            rows, starts = np.concatenate(rows), np.concatenate(starts)
            at = starts + offsets[rows]
            nothing = np.zeros(len(at), np.int64)
            yield _cell_batch(list(_entries(parts, span_hashes(data, at, at + WINDOW), nothing, rows, starts, nothing, ids, keys)))

    return run


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of the key space, the spans covered by smaller ids, and the runs to be looked at closer."""
    for cell in cells(batches):
        out, family, entries, keys, ids, known = [], Levels(), [], [], [], 0
        for key, packed in zip(cell.column("row").to_pylist(), cell.column("packed").to_pylist()):
            if key is not None:
                out.append((key, packed, None))
                continue
            hashes, contexts, rows, starts, lengths, own_ids, own_keys = _unpack(packed)
            family.add(hashes)
            entries.append((hashes, contexts, rows.astype(np.int64) + known, starts, lengths))
            known += len(own_ids)
            ids.append(own_ids)
            keys.append(own_keys)
        if entries:
            shared = family.repeated()
            hashes, contexts, rows, starts, lengths = (np.concatenate(x)[shared] for x in zip(*entries))
            ids, keys = np.concatenate(ids), np.concatenate(keys)
            keys, same = np.unique(keys, return_inverse=True)  # a document may come in several batches
            own = ids[rows]
            order = np.lexsort((own, contexts, hashes))
            hashes, contexts, own, rows, starts, lengths = (x[order] for x in (hashes, contexts, own, same[rows], starts, lengths))
            anchor = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(order)]
            run = anchor | np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(order)]
            covered = own > own[run][np.cumsum(run) - 1] if len(order) else run
            of = np.cumsum(anchor) - 1
            heads = np.flatnonzero(anchor)
            several = np.add.reduceat(run.astype(np.int64), heads) > 1 if len(heads) else run
            several &= np.minimum.reduceat(own, heads) < np.maximum.reduceat(own, heads) if len(heads) else run
            open_ = ~covered & several[of]
            ends = starts.astype(np.int64) + lengths + WINDOW
            out += [(key, spans, None) for key, spans in _by_row(rows[covered], keys, starts[covered], ends[covered])]
            out += [(key, None, spans) for key, spans in _by_row(rows[open_], keys, starts[open_], ends[open_])]
        for at in range(0, len(out), 20_000):
            yield _found_batch(out[at : at + 20_000])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered spans out of each text."""
    for batch, data, offsets in text_slices(batches, "text"):
        change = np.zeros(len(data) + 1, np.int32)
        for row, spans in enumerate(batch.column("covered").to_pylist()):
            if spans:
                found = np.frombuffer(b"".join(spans), np.uint32).reshape(-1, 2).astype(np.int64) + offsets[row]
                np.add.at(change, found[:, 0], 1)
                np.add.at(change, found[:, 1], -1)
        removed = np.cumsum(change[:-1]) > 0
        kept, starts, ends = [], [], []
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            own = removed[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
            kept.append(data[a:b][~own].tobytes() if len(edges) else data[a:b].tobytes())
            starts.append(edges[::2])
            ends.append(edges[1::2])
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (starts, ends)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), *lists], ["id", "kept", "starts", "ends"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte of a string of 50 that a document with a smaller id holds too.

    Returns for each row the id, ``kept`` (the bytes that stay, in order) and ``starts`` and
    ``ends`` of the removed spans in the UTF-8 bytes of the text. A null text counts as
    empty. Rows with the same id don't affect each other; a row without an id comes after
    all others. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def found(entries: DataFrame) -> DataFrame:
        return stored(gathered(entries).mapInArrow(_resolve, _FOUND), "substrings")

    entry = "cell long, row long, packed binary"
    runs = found(texts.mapInArrow(_index_runs(parts), entry))
    unclear = runs.where("open is not null").groupBy("row").agg(F.collect_list("open").alias("open"))
    windows = found(texts.join(unclear, "row").mapInArrow(_index_windows(parts), entry))
    covered = runs.select("row", "covered").union(windows.select("row", "covered")).where("covered is not null")
    spans = covered.groupBy("row").agg(F.collect_list("covered").alias("covered"))
    cut = texts.join(spans, "row", "left").mapInArrow(_cut, "id long, kept binary, starts array<long>, ends array<long>")
    return cut.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeats earlier documents in each of ``documents``, and a digest of the rest."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b)
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
