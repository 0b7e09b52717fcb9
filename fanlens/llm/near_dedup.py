"""Near-duplicate documents through ProbMinHash signatures.

A document is the set of its five-word shingles. A shingle weighs as much as it
has distinct words, so stuttering text counts less. Each shingle is a Poisson
process whose rate is its weight; every arrival falls on one of the signature's
registers at random, and a register keeps the shingle that arrives first. Two
signatures then agree on a register with the probability Jaccard similarity of
the documents. A shingle stops once it can no longer be first anywhere.

Registers are grouped into bands. Documents that agree on a band meet in a
bucket. Each text is first verified against the likeliest of its buckets' pivots,
which joins most of a large group. In a small bucket, texts that are still in
different classes are then verified pair by pair, unless their signatures are too
far apart. Those of larger buckets are compared by their rarest shingles: a
similar pair must share one of the few that make up a fifth of a text's weight (a
ninth for the smaller text). Passages that many documents quote therefore bring
no pairs together. A link needs an exact weighted Jaccard similarity at or above
the threshold, computed from the whole texts. Linked documents form classes.

Most texts share no bucket. They leave before their signatures or words are
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.llm.text import text_or_empty
from fanlens.session import new_run_dir, small_batches


class Sketch(NamedTuple):
    """Shingle length in words, least similarity of a link, and the signature's shape."""

    words: int = 5
    similarity: float = 0.8
    bands: int = 24
    rows: int = 5


#: Texts of a bucket that all its other texts are compared with first.
_PIVOTS = 16
#: Texts of a bucket up to which all its pairs are looked at, and such buckets at a time.
_SMALL_BUCKET, _BUCKETS_AT_ONCE = 16, 500
#: Bits of the filters before joins, and bits in one part of a filter, as powers of two.
_FILTER_BITS, _PART_BITS = 26, 15
#: Times that texts are compared with some of the larger classes before all that may be similar are.
_CLASS_ROUNDS = 2
#: Pairs go unverified if their signatures agree this many standard deviations less than the threshold.
_APART = 5.0
#: Bytes of text hashed at a time (a longer document is one piece of its own), and words within it.
_PIECE_BYTES, _WORDS_AT_ONCE = 500_000, 100_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: well-spread 64-bit numbers from any others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WHITE = np.isin(_LOWER, np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: A number for each byte, the same for both cases of A-Z and 0 for white space.
_BYTE_NUMBERS = np.where(_WHITE, np.uint64(0), _mix(_LOWER.astype(np.uint64) + _GOLDEN))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts in order, and how many words each text has."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    solid = ~_WHITE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    hashes = np.zeros(len(starts), np.uint64)
    stops = np.append(starts[1:], len(data))
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        part = slice(at, at + _WORDS_AT_ONCE)
        start, stop = starts[at], stops[part][-1]
        lengths = stops[part] - starts[part]
        place = np.arange(stop - start) - np.repeat(starts[part] - start, lengths)
        powers = np.multiply.accumulate(np.full(lengths.max(), _GOLDEN))
        hashes[part] = np.add.reduceat(_BYTE_NUMBERS[data[start:stop]] * powers[place], starts[part] - start)
    return _mix(hashes), np.diff(np.searchsorted(starts, ends))


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, weight and text number of each run of ``length`` words; a shorter text is one run.

    The weight is the number of distinct words in the run.
    """
    words, counts = hashed_words(texts)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    ends = np.cumsum(counts)
    at = np.arange(len(text)) + np.repeat(ends - counts - np.cumsum(runs) + runs, runs)
    words = np.append(words, np.zeros(length, np.uint64))
    keys, weights = np.zeros(len(text), np.uint64), np.zeros(len(text), np.int8)
    columns: list[np.ndarray] = []
    for i in range(length):
        inside = at + i < ends[text]
        column = np.where(inside, words[at + i], np.uint64(0))
        keys = keys * _GOLDEN + column
        for earlier in columns:
            inside &= column != earlier
        weights += inside
        columns.append(column)
    return _mix(keys), weights, text


def signatures(
    keys: np.ndarray, weights: np.ndarray, doc: np.ndarray, docs: int, registers: int
) -> np.ndarray:
    """The first shingle to arrive at each register of each document.

    All shingles of the batch draw their next arrivals together, more of them
    each time. Those whose time has passed their document's last first arrival
    drop out.
    """
    first = np.full(docs * registers, np.inf)
    holder = np.zeros(docs * registers, np.uint64)
    time, state, draws = np.zeros(len(keys)), keys, 1
    while len(keys):
        steps = state[:, None] + _GOLDEN * np.arange(1, draws + 1, dtype=np.uint64)
        random = _mix(steps)
        waits = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        place = doc[:, None] * registers + (_mix(random + _GOLDEN) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place.ravel(), times.ravel())
        row, column = np.nonzero(times == first[place])
        holder[place[row, column]] = keys[row]
        time, state = times[:, -1], steps[:, -1]
        going = time < first.reshape(docs, registers).max(axis=1)[doc]
        keys, state, weights, doc, time = (x[going] for x in (keys, state, weights, doc, time))
        draws = min(2 * draws, 64)
    return holder.reshape(docs, registers)


def _band_keys(texts: pa.Array, sketch: Sketch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts have words, their bucket keys, one per band, and the lowest byte of each register of all texts."""
    keys, weights, text = shingles(texts, sketch.words)
    found = signatures(keys, weights, text, len(texts), sketch.bands * sketch.rows)
    found = found.reshape(len(texts), sketch.bands, sketch.rows)
    buckets = np.tile(np.arange(sketch.bands, dtype=np.uint64), (len(texts), 1))
    for row in range(sketch.rows):
        buckets = _mix(buckets * np.uint64(31) + found[:, :, row] + _GOLDEN)
    full = np.bincount(text, minlength=len(texts)) > 0
    return full, buckets[full].view(np.int64), found.reshape(len(texts), -1).astype(np.uint8)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about _PIECE_BYTES each."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + length > _PIECE_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts):
        yield start, len(texts)


def band_keys(docs: DataFrame, id_col: str, text_col: str, sketch: Sketch) -> DataFrame:
    """id, node (MD5 of the text), bands and signature (one byte per register).

    ``bands`` holds one bucket key per band; a text without words has none.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("node"), text.cast("binary").alias("text")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _pieces(batch.column(2)):
                part = batch.slice(start, end - start)
                full, keys, registers = _band_keys(part.column(2), sketch)
                ends = np.cumsum([0, *(full * sketch.bands)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))
                signature = pa.array([row.tobytes() for row in registers], pa.binary())
                columns = [part.column(0), part.column(1), lists, signature]
                yield pa.RecordBatch.from_arrays(columns, ["id", "node", "bands", "signature"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, node binary, bands array<bigint>, signature binary")


def _most_apart(sketch: Sketch) -> tuple[float, int]:
    """Registers that may differ in a similar pair, and those up to which a pair is clearly similar."""
    registers = sketch.bands * sketch.rows
    spread = (sketch.similarity * (1 - sketch.similarity) / registers) ** 0.5
    return registers * (1 - sketch.similarity + _APART * spread), int(registers * (1 - sketch.similarity - spread))


def _bytes_of(column: pa.Array, width: int) -> np.ndarray:
    """One row of bytes for each value; all values have the same width."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _likeliest_pivots(members: DataFrame, sketch: Sketch) -> DataFrame:
    """node and to: the pivot of its bucket that is likeliest to be similar, with the registers that differ.

    Pivots that are clearly similar all get the same number, and the first of them
    is taken. A pivot is only compared with those before it.
    """
    registers = sketch.bands * sketch.rows
    most, sure = _most_apart(sketch)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = batch.column("pivots")
            counts = np.asarray(pivots.value_lengths())
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            pivot, signature = pivots.flatten().flatten()
            apart = (_bytes_of(batch.column("signature"), registers)[row] != _bytes_of(signature, registers)).sum(axis=1)
            itself = (_bytes_of(batch.column("node"), 16)[row] == _bytes_of(pivot, 16)).all(axis=1)
            place = counts.copy()
            place[row[itself]] = at[itself]
            keep = np.flatnonzero((apart <= most) & (at < place[row]))
            apart = np.maximum(apart, sure)
            keep = keep[np.lexsort((at[keep], apart[keep], row[keep]))]
            keep = keep[np.unique(row[keep], return_index=True)[1]]
            to = pa.StructArray.from_arrays([pa.array(apart[keep], pa.int32()), pivot.take(pa.array(keep))], ["apart", "other"])
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(row[keep])), to], ["node", "to"])

    rows = members.select("node", "signature", "pivots")
    return rows.mapInArrow(near, "node binary, to struct<apart: int, other: binary>")


def _pairs_of_small_buckets(members: DataFrame, sketch: Sketch) -> DataFrame:
    """node and other: texts of one bucket but different classes whose signatures don't rule out that they are similar."""
    registers = sketch.bands * sketch.rows
    most, _ = _most_apart(sketch)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, _BUCKETS_AT_ONCE) for batch in batches for at in range(0, len(batch), _BUCKETS_AT_ONCE))
        for part in parts:
            texts = part.column("texts")
            counts = np.asarray(texts.value_lengths())
            node, root, signature = texts.flatten().flatten()
            # Each text is paired with those after it in its bucket.
            after = np.repeat(np.cumsum(counts), counts) - np.arange(len(node)) - 1
            one = np.repeat(np.arange(len(node)), after)
            two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(after) - after, after)
            roots, signatures = _bytes_of(root, 16), _bytes_of(signature, registers)
            apart = (signatures[one] != signatures[two]).sum(axis=1)
            keep = (apart <= most) & (roots[one] != roots[two]).any(axis=1)
            pair = [node.take(pa.array(x[keep])) for x in (one, two)]
            yield pa.RecordBatch.from_arrays(pair, ["node", "other"])

    buckets = members.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("node", "root", "signature"))).alias("texts"))
    return buckets.select("texts").mapInArrow(near, "node binary, other binary").distinct()


def _likely_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose value is in the one column of ``keys``, and few others.

    A bitmap of fixed size drops most other rows before a join shuffles them.
    """
    key = keys.columns[0]
    place = F.pmod(F.xxhash64(key), F.lit(1 << _FILTER_BITS))
    parts = (
        keys.select(F.shiftright(place, _PART_BITS).alias("part"), place.bitwiseAND((1 << _PART_BITS) - 1).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bitmap = np.zeros((1 << (_FILTER_BITS - _PART_BITS), (1 << _PART_BITS) // 8), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    held = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def among(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column("place"))
            found = (held.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            yield batch.select(batch.schema.names[:-1]).filter(pa.array(found.astype(bool)))

    return rows.withColumn("place", place).mapInArrow(among, rows.schema)


def _shingle_sets(texts: DataFrame, sketch: Sketch) -> DataFrame:
    """node, keys and weights (the distinct shingles, ascending) and size (the sum of the weights) of node and text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _pieces(batch.column(1)):
                part = batch.slice(start, end - start)
                keys, weights, text = shingles(part.column(1), sketch.words)
                keys = keys.view(np.int64)
                order = np.lexsort((keys, text))
                keys, weights, text = keys[order], weights[order], text[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)]
                keys, weights, text = keys[new], weights[new], text[new]
                ends = pa.array(np.searchsorted(text, np.arange(end - start + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (keys, weights)]
                size = pa.array(np.bincount(text, weights, end - start).astype(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), *lists, size], ["node", "keys", "weights", "size"])

    return texts.select("node", "text").mapInArrow(
        listed, "node binary, keys array<bigint>, weights array<tinyint>, size bigint"
    )


def _telling_shingles(sets: DataFrame, sketch: Sketch) -> DataFrame:
    """node, size, key and left: the shingles by which each text of ``sets`` can be similar to another.

    Shingles are ordered from rare to common, and ``left`` is the text's weight
    from a shingle on. A similar pair's rarest common shingle has all that the
    pair shares at or after it, in both texts. So it lies where enough weight is left.
    """
    each = sets.select("node", "size", F.explode(F.arrays_zip("keys", "weights")).alias("s")).select(
        "node", "size", F.col("s.keys").alias("key"), F.col("s.weights").alias("weight")
    )
    holders = each.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    onwards = Window.partitionBy("node").orderBy(F.desc("holders"), "key")
    left = each.join(holders, "key").withColumn("left", F.sum("weight").over(onwards))
    return left.filter(F.col("left") >= sketch.similarity * F.col("size")).drop("weight", "holders")


def _may_be_similar(sketch: Sketch) -> Column:
    """Whether two texts have enough weight left from a common shingle on."""
    share = sketch.similarity / (1 + sketch.similarity)
    return F.least("left", "other_left") >= share * (F.col("size") + F.col("other_size"))


def _other(rows: DataFrame) -> DataFrame:
    return rows.select("key", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "key"])


def _with_largest_class(telling: DataFrame, sketch: Sketch, number: int) -> DataFrame:
    """node and other: texts that may be similar to one of up to _PIVOTS texts of the class that holds a shingle most often.

    Another ``number`` deals a class's texts anew. A text meets at most
    _PIVOTS others for each of its shingles, however large their class is.
    """
    dealt = F.xxhash64("node", "key", F.lit(number))
    slots = telling.groupBy("key", "root", F.pmod(dealt, F.lit(_PIVOTS)).alias("slot")).agg(
        F.min(F.struct(dealt, "node", "size", "left")).alias("text"), F.count("*").alias("n")
    )
    held = slots.groupBy("key", "root").agg(F.sum("n").alias("n"), F.collect_list("text").alias("texts"))
    largest = held.groupBy("key").agg(F.max(F.struct("n", "root", "texts")).alias("one"), F.count("*").alias("classes"))
    texts = largest.filter("classes > 1").select("key", F.col("one.root").alias("other_root"), F.explode("one.texts").alias("text"))
    others = texts.select("key", "other_root", *[F.col(f"text.{c}").alias(f"other_{c}") for c in ("node", "size", "left")])
    pairs = telling.join(others, "key").filter((F.col("root") != F.col("other_root")) & _may_be_similar(sketch))
    return pairs.select("node", F.col("other_node").alias("other")).distinct()


def _between_classes(telling: DataFrame, stored: Callable[[DataFrame, str], DataFrame], sketch: Sketch) -> DataFrame:
    """node and other: all texts of different classes that may be similar.

    A shingle must leave the smaller text of a pair enough weight for a partner
    of the same size, so only that text's first ninth counts at a similarity of
    0.8. Members of the class that holds a shingle most often only meet the others.
    """
    mixed = (
        telling.groupBy("key", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"))
        .filter("main.n < n")
        .select("key", F.col("main.root").alias("main"))
    )
    open_ = stored(telling.join(mixed, "key").withColumn("in_main", F.col("root") == F.col("main")).drop("main"), "open")
    share = sketch.similarity / (1 + sketch.similarity)
    smaller, larger = open_.filter(F.col("left") >= 2 * share * F.col("size")), _other(open_)
    similar = (
        (F.struct("size", "node") < F.struct("other_size", "other_node"))
        & (F.col("root") != F.col("other_root"))
        & _may_be_similar(sketch)
    )
    pairs = smaller.filter("NOT in_main").join(larger, "key").filter(similar)
    pairs = pairs.unionByName(smaller.filter("in_main").join(larger.filter("NOT other_in_main"), "key").filter(similar))
    return pairs.select("node", F.col("other_node").alias("other")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, sketch: Sketch) -> DataFrame:
    """The pairs (node, other) whose texts are similar enough, by exact comparison of all their shingles."""
    # Both sides take the same columns, so that Spark shuffles the sets once.
    columns = ("node", "keys", "weights", "size")
    own = sets.select(*[F.col(c).alias(f"own_{c}") for c in columns])
    other = sets.select(*[F.col(c).alias(f"other_{c}") for c in columns])
    sides = pairs.join(own, F.col("node") == F.col("own_node")).join(other, F.col("other") == F.col("other_node"))
    # Texts whose sizes differ too much can't be similar.
    least, most = F.least("own_size", "other_size"), F.greatest("own_size", "other_size")
    sides = sides.filter(least >= sketch.similarity * most)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for keys, weights, size, other_keys, _, other_size in zip(*batch.columns[2:], strict=True):
                keys, other_keys = (np.asarray(x.values) for x in (keys, other_keys))
                at = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
                shared = int(np.asarray(weights.values)[other_keys[at] == keys].sum(dtype=np.int64))
                keep.append(shared >= sketch.similarity * (size.as_py() + other_size.as_py() - shared))
            yield batch.select(["node", "other"]).filter(pa.array(keep, pa.bool_()))

    compared = ("node", "other", "own_keys", "own_weights", "own_size", "other_keys", "other_weights", "other_size")
    return sides.select(*compared).mapInArrow(verified, "node binary, other binary")


def _crowded(members: DataFrame, stored: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """Members of buckets with two nodes or more, each with its bucket's pivots.

    A bucket's nodes are dealt to _PIVOTS slots, and the least of each slot is a
    pivot. The pivots are stored before the join, so that Spark can split a hot
    bucket's members over several tasks.
    """
    slots = members.groupBy("bucket", (F.xxhash64("node") % _PIVOTS).alias("slot")).agg(
        F.min(F.struct("node", "signature")).alias("pivot"), F.count("*").alias("n")
    )
    pivots = slots.groupBy("bucket").agg(F.sort_array(F.collect_list("pivot")).alias("pivots"), F.sum("n").alias("n"))
    return members.join(stored(pivots.filter("n > 1").drop("n"), name), "bucket")


def _likeliest(pairs: DataFrame) -> DataFrame:
    """Each node with the likeliest of its partners."""
    return pairs.groupBy("node").agg(F.min("to").alias("to")).select("node", F.col("to.other").alias("other"))


def linked_classes(docs: DataFrame, sketches: DataFrame, text_col: str, sketch: Sketch, folder: str) -> DataFrame:
    """node and root of each text that is similar to another. ``folder`` takes each round's tables."""
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    nodes = stored(sketches.groupBy("node").agg(F.first("bands").alias("bands"), F.first("signature").alias("signature")), "nodes")
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = stored(placed.groupBy("bucket").count().filter("count > 1").select("bucket"), "buckets")
    # Signatures are as long as many bucket keys, so they only join the texts that share a bucket.
    meeting = stored(_likely_among(placed, buckets).join(buckets, "bucket", "left_semi"), "meeting")
    shared = stored(meeting.join(nodes.select("node", "signature"), "node"), "shared")
    text = text_or_empty(text_col)
    wanted = meeting.select("node").distinct()
    texts = docs.select(F.unhex(F.md5(text)).alias("node"), text.cast("binary").alias("text"))
    texts = _likely_among(texts, wanted).dropDuplicates(["node"]).join(wanted, "node", "left_semi")
    sets = stored(_shingle_sets(texts, sketch), "sets")
    # First each text's likeliest pivot: texts of one class mostly share it.
    found = stored(_similar(_likeliest(_likeliest_pivots(_crowded(shared, stored, "pivots"), sketch)), sets, sketch), "pivot-links")
    roots = classes(found, f"{folder}/pivot-roots")
    # Then texts that share a bucket with another class.
    labelled = _with_roots(meeting, roots)
    mixed = labelled.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("n"))
    mixed = stored(mixed.filter("a <> b").select("bucket", "n"), "mixed")
    small, large = mixed.filter(F.col("n") <= _SMALL_BUCKET), mixed.filter(F.col("n") > _SMALL_BUCKET)
    pairs = _pairs_of_small_buckets(_with_roots(shared.join(small, "bucket", "left_semi"), roots), sketch)
    contested = meeting.join(large, "bucket", "left_semi").select("node").distinct()
    open_sets = stored(sets.join(contested, "node", "left_semi"), "open-sets")
    telling = stored(_telling_shingles(open_sets, sketch), "telling")
    # One link joins two classes. Most classes of a large group join it before all their texts need comparing.
    for number in range(_CLASS_ROUNDS):
        closest = _with_largest_class(_with_roots(telling, roots), sketch, number)
        links = stored(_similar(closest, open_sets, sketch), f"class-links-{number}")
        if links.isEmpty():
            break
        roots = joined_classes(roots, links, f"{folder}/class-roots-{number}")
    pairs = stored(pairs.unionByName(_between_classes(_with_roots(telling, roots), stored, sketch)), "pairs")
    if pairs.isEmpty():
        return roots
    return joined_classes(roots, stored(_similar(pairs, sets, sketch), "other-links"), f"{folder}/roots")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the class of each node; a node without links is its own class."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def classes(edges: DataFrame, folder: str) -> DataFrame:
    """node and root for every node that has a link; linked nodes share a root.

    Each round points every node at the smallest root among itself, its
    neighbours and its root's root, until nothing changes. Labels stay in the
    shared folder and never reach the driver.
    """
    spark = edges.sparkSession
    both = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    labels = both.groupBy("node").agg(F.min("other").alias("root")).withColumn("root", F.least("node", "root"))
    number = 0
    while True:
        path = f"{folder}/{number}"
        labels.write.mode("overwrite").parquet(path)
        labels = spark.read.parquet(path)
        if number and labels.filter("changed").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
        near = both.join(labels.toDF("other", "root"), "other").select("node", "root", F.lit(None).alias("before"))
        least = (
            labels.withColumn("before", F.col("root"))
            .unionByName(near)
            .groupBy("node")
            .agg(F.min("root").alias("root"), F.min("before").alias("before"))
        )
        labels = least.join(labels.toDF("root", "next"), "root", "left").select(
            "node", F.least("root", "next").alias("root"), (F.least("root", "next") != F.col("before")).alias("changed")
        )
        number += 1


def joined_classes(roots: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """node and root after ``links`` have joined some of the classes in ``roots``.

    Only the roots are linked anew, so the cost depends on the new links and not
    on those that made the classes.
    """
    spark = roots.sparkSession
    one = _with_roots(links, roots).select(F.col("other").alias("node"), F.col("root").alias("one"))
    between = _with_roots(one, roots).filter("one <> root").select(F.col("one").alias("node"), F.col("root").alias("other"))
    between.distinct().write.mode("overwrite").parquet(f"{folder}/between")
    above = classes(spark.read.parquet(f"{folder}/between"), f"{folder}/above")
    known = roots.unionByName(above.select("node", F.col("node").alias("root"))).distinct()
    joined = known.join(above.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    joined.write.mode("overwrite").parquet(f"{folder}/joined")
    return spark.read.parquet(f"{folder}/joined")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sketch: Sketch = Sketch()
) -> DataFrame:
    """One row per document: id, node (MD5 of its text), class_id, class_size and kept.

    ``class_id`` is the smallest id in the class, and one row with that id is
    kept. A document without near copies is a class of its own. Texts without
    words only match equal texts; null texts count as empty. The result is the
    same for rows repeated in full but for ``kept``, so those rows are counted
    and spread out again.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-dedup")
    with small_batches(spark):
        band_keys(docs, id_col, text_col, sketch).write.mode("overwrite").parquet(f"{folder}/bands")
        bands = spark.read.parquet(f"{folder}/bands")
        roots = linked_classes(docs, bands, text_col, sketch, folder)
    rows = (
        bands.groupBy("id", "node")
        .agg(F.count("*").alias("copies"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sizes = rows.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("best"), F.sum("copies").alias("class_size")
    )
    return (
        rows.join(sizes, "root")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select(
            "id",
            "node",
            F.col("best.id").alias("class_id"),
            "class_size",
            (
                F.col("id").eqNullSafe(F.col("best.id")) & (F.col("node") == F.col("best.node")) & (F.col("copy") == 1)
            ).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sketch: Sketch = Sketch()
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per class."""
    kept = near_duplicates(docs, id_col, text_col, sketch).filter("kept").select("id", "node")
    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        F.unhex(F.md5(text_or_empty(text_col))).alias("node"),
    )
    same = packed["id"].eqNullSafe(kept["id"]) & (packed["node"] == kept["node"])
    return packed.join(kept, same, "left_semi").dropDuplicates(["id", "node"]).select("row.*")
