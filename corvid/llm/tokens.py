"""Byte-level BPE tokens through a SentencePiece model made from a rank file.

The rank file lists byte strings in merge order. Every byte becomes one letter, every
byte string a piece scored by its negative rank, and the model normalises nothing, so
merging by score is merging by rank. Texts are split by a pattern and each part is
encoded separately; decoding maps pieces back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import ship_package
from corvid.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Parts of a text that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Parts that a worker remembers with their ids.
REMEMBERED = 400_000
_LETTERS = [chr(256 + byte) for byte in range(256)]
_SPELL = dict(enumerate(_LETTERS))
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Byte strings with their ranks, from lines of base64 and rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines.splitlines())}


def model_proto(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks; the id after the last is 'unknown'."""
    pieces = sorted(ranks, key=ranks.__getitem__)
    if [ranks[p] for p in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    spell = lambda piece: "".join(map(_LETTERS.__getitem__, piece)).encode()
    entry = lambda text, score, kind: _message(1, _message(1, text) + b"\x15" + struct.pack("<f", score) + _number(3, kind))
    return b"".join(
        [
            *(entry(spell(piece), -rank, _NORMAL) for rank, piece in enumerate(pieces)),
            entry(b"<unk>", 0.0, _UNKNOWN),
            _message(2, _number(3, _BPE) + _number(4, len(pieces) + 1)),
            _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)),
        ]
    )


class ByteBpe:
    """Encoder and decoder for one rank file. Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, lines: bytes, pattern: str = PATTERN) -> None:
        ranks = read_ranks(lines)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto(ranks))
        self.split = regex.compile(pattern).findall
        letters = {letter: byte for byte, letter in enumerate(_LETTERS)}
        self.bytes_of = [bytes(map(letters.__getitem__, self.model.id_to_piece(i))) for i in range(len(ranks))]
        # A part that is a piece is that piece, even where merging alone would not lead to it.
        self.whole = {piece: struct.pack("<I", rank) for piece, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; parts that texts have in common are encoded once."""
        parts = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        raw = [part.encode() for part in new]
        merged = [i for i, piece in enumerate(raw) if piece not in self.whole]
        self.known.update(zip(new, map(self.whole.get, raw)))
        spelled = [raw[i].decode("latin-1").translate(_SPELL) for i in merged]
        for i, ids in zip(merged, self.model.encode(spelled, num_threads=1) if spelled else []):
            self.known[new[i]] = array("I", ids).tobytes()
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _codec(lines: bytes) -> ByteBpe:
    """One encoder for each worker."""
    return ByteBpe(lines)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` (ids as little-endian unsigned 32-bit integers) and ``decoded`` (their bytes).

    ``ranks_path`` is a rank file; by default the multilingual one in the folder that
    TOKENIZER_DIR names. A null text counts as empty and has no ids. Input columns of
    these two names are replaced.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        lines = file.read()
    kept = docs.drop("token_ids", "decoded")
    text_at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = codec.encode(pc.fill_null(rows.column(text_at), "").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                    [*rows.schema.names, "token_ids", "decoded"],
                )

    schema = kept.limit(0).withColumns({"token_ids": F.lit(b""), "decoded": F.lit(b"")}).schema
    return kept.mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, for each of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
