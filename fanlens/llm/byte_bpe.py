"""Byte-level BPE encoding and decoding with a plain rank file.

The vocabulary becomes a SentencePiece BPE model without any training: byte
``b`` is written as the character U+0100 + b, each token's score is its
negative rank, and normalisation is the identity. SentencePiece then merges
the pair of lowest rank first, as byte-level BPE does. Every match of the split
pattern is encoded on its own; decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import text_or_empty

#: Splits a text into words, numbers, runs of signs and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTE_CHARS = {b: chr(0x100 + b) for b in range(256)}
#: Pre-tokens longer than this are encoded each time; the cache holds so many others.
_CACHED_CHARS, _CACHED_PIECES = 64, 150_000
_ROWS_PER_BATCH = 256


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file by id. The ids must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("token ids must run from 0 without a gap")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: text and messages, integers, or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the token ids."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [("".join(map(_BYTE_CHARS.get, token)), -float(i), normal) for i, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, unknown))
    body = [
        _field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind))
        for piece, score, kind in pieces
    ]
    trainer = _field(2, _field(3, bpe))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(body) + trainer + _field(3, identity)


class PieceIds(dict):
    """Token ids by pre-token, filled on demand.

    A pre-token that is itself a token keeps that id, without merging.
    """

    def __init__(self, tokens: list[bytes]):
        import sentencepiece

        self._whole = {token: (i,) for i, token in enumerate(tokens)}
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens)).encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode("utf-8", "surrogatepass")
        ids = self._whole.get(raw) or tuple(self._encode("".join(map(_BYTE_CHARS.get, raw))))
        if len(piece) <= _CACHED_CHARS:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode(
    docs: DataFrame,
    tokens: list[bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """One row per document: id and ids (array of token ids).

    A null text counts as empty and gives an empty array. Special tokens have
    no meaning: their strings are encoded as ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(pattern).findall
        ids_of = PieceIds(vocabulary.value).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                part = batch.slice(start, _ROWS_PER_BATCH)
                ids = [
                    np.fromiter(chain.from_iterable(map(ids_of, split(text.as_py()))), np.int32)
                    for text in part.column(1)
                ]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(encode_batches, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokens: list[bytes], ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; null ids count as none."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        token = vocabulary.value.__getitem__
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy())
        parts = np.split(flat, ends[:-1]) if len(ids) else []
        return pa.array([b"".join(map(token, part.tolist())) for part in parts], pa.binary())

    return encoded.withColumn(out_col, bytes_of(ids_col))
