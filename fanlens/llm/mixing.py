"""Mixing sources to target token counts by entropy balancing.

Each document gets a rate between 0 and 2 copies. Of all rates that meet the
sources' token targets, entropy balancing picks those nearest to the neutral
rate 1 in relative entropy. They tilt exponentially with the document's size
``x`` (in units of the source's mean): odds ``exp(l * x)`` of each of two
possible copies. Only the multiplier ``l`` of each source is unknown. It solves
a convex dual, found by Newton steps whose sums Spark computes.

Rounding the rates into whole copies uses a fixed number between 0 and 1 per
document. A last search moves each multiplier until the *rounded* copies meet
the target, so a source misses its target by about one document at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import WORD_PATTERN
from fanlens.session import new_run_dir

MAX_COPIES = 2
_NEWTON_STEPS = 25
_TOLERANCE = 1e-2
#: Multipliers tried per pass and number of passes of the rounding search.
_TRIES, _PASSES = 32, 6
#: The search ends here on its scale; sinh(25) gives every document both copies.
_LAST = 25.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def share_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5
) -> dict[str | None, float]:
    """Each source's target: its weight's part of ``share`` times all sizes.

    Weights go round over the sources in code point order, null last. No
    target exceeds MAX_COPIES times its source's size; the excess is shared
    out again by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    target: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > MAX_COPIES * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: float(MAX_COPIES * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def _multipliers(docs: DataFrame, values: dict[str | None, list[float]], names: list[str]) -> DataFrame:
    """Join the sources' current numbers to the documents: one broadcast row per source."""
    rows = [(source, *numbers) for source, numbers in values.items()]
    schema = ", ".join(["key string", *(f"{name} double" for name in names)])
    table = docs.sparkSession.createDataFrame(rows, schema)
    return docs.join(F.broadcast(table), docs["source"].eqNullSafe(table["key"])).drop("key")


def _tilted(multiplier: Column) -> Column:
    """Expected copies of a document whose size is ``x`` mean sizes."""
    return MAX_COPIES / (1 + F.exp(F.least(F.lit(700.0), -multiplier * F.col("x"))))


def _solve_dual(histogram: DataFrame, target: dict[str | None, float], mean: dict[str | None, float]) -> dict:
    """Newton steps on every source at once; a step that leaves the known bracket halves it.

    ``histogram`` has one row per source and size, with the number ``n`` of
    such documents, which gives the same sums as the documents themselves.
    """
    low, high, at = ({s: v for s in target} for v in (-math.inf, math.inf, 0.0))
    open_ = {s for s in target if target[s] > 0}
    for _ in range(_NEWTON_STEPS):
        if not open_:
            break
        rows = _multipliers(histogram, {s: [at[s], mean[s]] for s in open_}, ["l", "mean"])
        rate = _tilted(F.col("l"))
        sums = (
            rows.withColumn("x", F.col("size") / F.col("mean"))
            .withColumn("rate", rate)
            .groupBy("source")
            .agg(
                F.sum(F.col("n") * F.col("size") * F.col("rate")),
                F.sum(F.col("n") * F.col("size") * F.col("x") * F.col("rate") * (1 - F.col("rate") / MAX_COPIES)),
            )
            .collect()
        )
        for source, taken, slope in sums:
            miss = taken - target[source]
            if abs(miss) <= _TOLERANCE * target[source]:
                open_.discard(source)
                continue
            (high if miss > 0 else low)[source] = at[source]
            step = at[source] - miss / slope if slope > 0 else math.nan
            if not low[source] < step < high[source] or abs(step) > 8 * abs(at[source]) + 8:
                ends = low[source], high[source]
                step = sum(ends) / 2 if all(map(math.isfinite, ends)) else 4 * at[source] + math.copysign(1, -miss)
            at[source] = step
    return at


def _copies(multiplier: Column) -> Column:
    return F.floor(_tilted(multiplier) + F.col("u"))


def _fit_rounding(docs: DataFrame, target: dict, start: dict, mean: dict) -> dict[str | None, float]:
    """The multiplier of each source whose rounded copies come nearest to its target.

    Copies never fall as the multiplier grows, so each pass narrows the range
    to the gap between two of the tries. ``asinh`` gives small and very large
    multipliers an even scale.
    """
    # Sums of doubles vary with the order of rows. Rounding them away makes equal
    # runs try the same multipliers; all sums from here on are whole numbers.
    centre = {s: round(math.asinh(start[s]), 2) for s in target}
    span = {s: (centre[s] - 1.0, centre[s] + 1.0) for s in target}
    best: dict = {s: (math.inf, math.sinh(centre[s])) for s in target}
    names = [f"l{i}" for i in range(_TRIES)]
    for _ in range(_PASSES):
        tries = {
            s: [math.sinh(a + (b - a) * i / (_TRIES - 1)) for i in range(_TRIES)] for s, (a, b) in span.items()
        }
        rows = _multipliers(docs, {s: [*tries[s], mean[s]] for s in target}, [*names, "mean"])
        rows = rows.withColumn("x", F.col("size") / F.col("mean"))
        sums = rows.groupBy("source").agg(*(F.sum(F.col("size") * _copies(F.col(n))) for n in names)).collect()
        for source, *taken in sums:
            missed = [t - target[source] for t in taken]
            nearest = min(range(_TRIES), key=lambda i: abs(missed[i]))
            best[source] = min(best[source], (abs(missed[nearest]), tries[source][nearest]))
            low, high = span[source]
            above = next((i for i, m in enumerate(missed) if m > 0), _TRIES)
            step = (high - low) / (_TRIES - 1)
            if above == 0:
                span[source] = (low - 4 * (high - low), low)
            elif above == _TRIES:
                span[source] = (high, min(high + 4 * (high - low), _LAST))
            else:
                span[source] = (low + step * (above - 1), low + step * above)
    return {s: v for s, (_, v) in best.items()}


#: The fractional part of the golden ratio, whose multiples spread evenly between whole numbers.
_GOLDEN = 0.6180339887498949


def _spread(row: Column, number: Column) -> Column:
    """A document's fixed number between 0 and 1. Rows equal in full are numbered, and theirs are spread evenly."""
    first = (row.bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    return F.pmod(first + number * _GOLDEN, F.lit(1.0))


def fit(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...], share: float
) -> tuple[DataFrame, dict[str | None, list[float]]]:
    """The documents' sizes, and per source: multiplier, mean size, total size and target.

    The texts are read once. Sizes go to the shared folder as one row per
    document (id, source, size, row (a hash of the whole row), number (among
    equal rows) and u), and every pass reads those.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mixing")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(*docs.columns).alias("row"),
    )
    rows.groupBy("id", "source", "size", "row").agg(F.count("*").alias("equal")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("equal") - 1)).alias("number")
    ).withColumn("u", _spread(F.col("row"), F.col("number"))).write.parquet(folder + "/sizes")
    sized = spark.read.parquet(folder + "/sizes")
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("n")).persist()
    totals = histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("size")), F.sum("n")).collect()
    sizes = {source: total for source, total, _ in totals}
    mean = {source: max(1.0, total / n) for source, total, n in totals}
    target = share_targets(sizes, weights, share)
    fitted = _fit_rounding(sized, target, _solve_dual(histogram, target, mean), mean) if target else {}
    histogram.unpersist()
    return sized, {s: [fitted[s], mean[s], float(sizes[s]), target[s]] for s in target}


def _with_copies(sized: DataFrame, numbers: dict[str | None, list[float]]) -> DataFrame:
    """Add source_size, target and copies (0, 1 or 2) to rows with source, size and u."""
    rows = _multipliers(sized, numbers, ["l", "mean", "source_size", "target"])
    return rows.withColumn("x", F.col("size") / F.col("mean")).withColumn("copies", _copies(F.col("l")).cast("int"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
) -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies, taken.

    ``size`` counts words; a null text has none. ``copies`` is 0, 1 or 2. One
    row per *source* reaches Spark's driver; the documents stay distributed.
    Equal runs give equal copies. Rows that are equal in full share the copies
    that are due to them evenly.
    """
    sized, numbers = fit(docs, id_col, text_col, source_col, weights, share)
    return _with_copies(sized, numbers).select(
        "id",
        "source",
        "size",
        F.col("source_size").cast("long").alias("source_size"),
        "target",
        "copies",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
    )


def repeat_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it."""
    sized, numbers = fit(docs, id_col, text_col, source_col, weights, share)
    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("packed"),
        F.xxhash64(*docs.columns).alias("row"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    equal = sized.filter("equal > 1")
    if equal.isEmpty():
        taken = _with_copies(packed.withColumn("u", _spread(F.col("row"), F.lit(0))), numbers)
    else:
        # One of the equal rows stands for all and gets the copies of all.
        single = packed.join(equal.select("row").distinct(), "row", "left_anti")
        total = _with_copies(equal, numbers).groupBy("row").agg(F.sum("copies").cast("int").alias("copies"))
        several = packed.dropDuplicates(["row"]).join(total, "row")
        taken = _with_copies(single.withColumn("u", _spread(F.col("row"), F.lit(0))), numbers)
        taken = taken.select("packed", "copies").unionByName(several.select("packed", "copies"))
    return taken.filter("copies >= 1").select("packed", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("packed.*")
