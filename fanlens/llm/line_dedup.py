"""Removal of lines that many documents share, such as menus and notices.

Two Bloom filters find suspects without moving a line: one holds the hashes
that some document has, the other those that at least two documents have. Only
lines in the second filter are shuffled, as 128-bit hashes with counts already
added up per task, for an exact count of their documents. A suspect that turns
out to be rare costs time but changes no result, so the filters have a fixed
size at any number of lines.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import WHITE, text_or_empty

#: Bits of each filter, as a power of two, and the slices in which tasks' filters are merged.
FILTER_BITS = 26
_SLICES = 64
_PROBES = 2
#: Distinct suspects that a task adds up before it passes them on.
_PENDING = 200_000


def line_keys(text: bytes) -> list[bytes]:
    """Each line without outer white space, A-Z in lower case."""
    white = WHITE.encode()
    return [line.strip(white) for line in text.lower().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    import xxhash

    joined = b"".join(map(xxhash.xxh3_128_digest, keys))
    return np.frombuffer(joined, np.uint64).reshape(len(keys), 2)


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions, one row per hash: a Bloom filter needs them all set."""
    step = hashes[:, 1] | np.uint64(1)
    places = [(hashes[:, 0] + np.uint64(i) * step) & np.uint64((1 << bits) - 1) for i in range(_PROBES)]
    return np.stack(places, axis=1).astype(np.int64)


def _distinct_keys(text: bytes, min_chars: int) -> list[bytes]:
    """Keys of a document with ``min_chars`` code points or more, each once."""
    keys = dict.fromkeys(line_keys(text))
    return [k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)]


def repeated_filter(texts: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> np.ndarray:
    """The second filter, as packed bits: hashes that at least two documents may have.

    Every task fills both filters for its own documents. Their slices are then
    merged pairwise by position: twice seen is what either has twice, or both once.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
        for batch in batches:
            for text in batch.column(0):
                keys = _distinct_keys(text.as_py(), min_chars)
                if keys:
                    places = _probes(_hashes(keys), bits).ravel()
                    twice[places[once[places]]] = True
                    once[places] = True
        for i, (a, b) in enumerate(zip(np.split(once, _SLICES), np.split(twice, _SLICES), strict=True)):
            if a.any():
                packed = [zlib.compress(np.packbits(x).tobytes(), 1) for x in (a, b)]
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "once": packed[:1], "twice": packed[1:]})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = np.zeros((1 << bits) // _SLICES // 8, np.uint8)
        for batch in batches:
            for row in zip(batch.column("once"), batch.column("twice"), strict=True):
                a, b = (np.frombuffer(zlib.decompress(x.as_py()), np.uint8) for x in row)
                once, twice = once | a, twice | b | (once & a)
        yield pa.RecordBatch.from_pydict({"slice": [key[0]], "twice": [twice.tobytes()]}, _MERGED)

    filled = texts.select("text").mapInArrow(fill, "slice int, once binary, twice binary")
    merged = filled.groupBy("slice").applyInArrow(merge, "slice int, twice binary").collect()
    packed = np.zeros((_SLICES, (1 << bits) // _SLICES // 8), np.uint8)
    for number, part in merged:
        packed[number] = np.frombuffer(part, np.uint8)
    return packed.ravel()


_MERGED = pa.schema([("slice", pa.int32()), ("twice", pa.binary())])


def _suspects(keys: list[bytes], packed: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of the keys that the filter holds."""
    if not keys:
        return np.zeros((0, 2), np.uint64)
    hashes = _hashes(keys)
    places = _probes(hashes, bits)
    held = (packed[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1
    return hashes[held.all(axis=1)]


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per document: id, n_lines (before), n_dropped and kept_text.

    A line goes if its key has ``min_chars`` code points and ``min_docs``
    documents or more hold it. With ``keep_first``, the document of smallest id
    (then text) that holds it keeps its first such line. Null texts count as
    one empty line, and a document whose lines all go keeps an empty text.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("node"), text.cast("binary").alias("text"))
    spark = docs.sparkSession
    packed = spark.sparkContext.broadcast(repeated_filter(rows, min_chars, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["line", "n"]
            )

        for batch in batches:
            for value in batch.column(0):
                found = _suspects(_distinct_keys(value.as_py(), min_chars), packed.value, bits)
                seen.update(map(bytes, found.view("V16").ravel().tolist()))
                if len(seen) >= _PENDING:
                    yield passed_on()
                    seen.clear()
        yield passed_on()

    counts = rows.select("text").mapInArrow(count, "line binary, n bigint")
    shared = counts.groupBy("line").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs).select("line")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, value in zip(batch.column(0), batch.column(1), strict=True):
                found = _suspects(_distinct_keys(value.as_py(), min_chars), packed.value, bits)
                lines = pa.array(found.view("V16").ravel().tolist(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([node.as_py()] * len(lines), pa.binary()), lines], ["node", "line"])

    held = rows.select("node", "text").mapInArrow(holders, "node binary, line binary").join(shared, "line")
    if keep_first:
        owners = rows.select("node", "id").groupBy("node").agg(F.min("id").alias("id"))
        first = held.join(owners, "node").groupBy("line").agg(F.min(F.struct("id", "node")).alias("first"))
        held = held.join(first, "line").withColumn("first", F.col("first.node") == F.col("node"))
    else:
        held = held.withColumn("first", F.lit(False))
    gone = held.groupBy("node").agg(
        F.collect_set("line").alias("lines"), F.collect_set(F.when(F.col("first"), F.col("line"))).alias("firsts")
    )
    return _without(rows.join(gone, "node", "left").select("id", "text", "lines", "firsts"))


def _without(rows: DataFrame) -> DataFrame:
    """Cut the given lines out of each text; one listed in ``firsts`` stays at its first place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, dropped, kept = [], [], []
            for text, lines, firsts in zip(*batch.columns[1:], strict=True):
                text, gone, once = text.as_py(), set(lines.as_py() or ()), set(firsts.as_py() or ())
                parts = text.split(b"\n")
                if gone:
                    stay = []
                    for part, line in zip(parts, map(bytes, _hashes(line_keys(text)).view("V16").ravel().tolist()), strict=True):
                        if line not in gone or line in once:
                            stay.append(part)
                            once.discard(line)
                else:
                    stay = parts
                total.append(len(parts))
                dropped.append(len(parts) - len(stay))
                kept.append(b"\n".join(stay))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_lines", "n_dropped", "kept_text"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    cut_rows = rows.mapInArrow(cut, f"id {kind}, n_lines bigint, n_dropped bigint, kept_text binary")
    return cut_rows.withColumn("kept_text", F.col("kept_text").cast("string"))
