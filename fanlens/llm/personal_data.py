"""Personal data in texts: known formats, and identifiers found through their context.

Seeds are entities that their format alone gives away: e-mail and IP addresses,
payment cards, telephone numbers and long hexadecimal secrets. The words before
them are lexical patterns, such as ``token = "``. Patterns and the identifiers
that they introduce form a graph. Spark scores it in rounds: a pattern is as
good as the identifiers it introduces, and an identifier is as good as its best
pattern. Patterns of high score then reveal identifiers of unknown format.

All positions count code points, with the end exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import let, text_or_empty
from fanlens.session import new_run_dir

KINDS = ("email", "ip", "card", "phone", "secret")
# Each pattern starts only where a run of its first characters starts, or right
# after the match before, and never gives characters back. Matches are those of
# the plain pattern in the comment, but long runs take linear time.
_PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
_SECRET_SEED = "^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"
#: Characters before an identifier in which its pattern is looked for, and the pattern: two words or signs.
_CONTEXT_CHARS = 40
_CONTEXT = r"(?<!\S)(\S+\s+\S+(?:\s+[\"'(<\[]?)?)$"


class Confidence(NamedTuple):
    """``support``: distinct seeds that a pattern needs; ``score``: from 0 to 1; ``rounds``: of scoring."""

    support: int = 3
    score: float = 0.8
    rounds: int = 3


def _located(text: Column, pattern: str) -> Column:
    """start, end and value of every match, leftmost first, without overlap."""

    def place(pieces: Column, values: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

        def add(done: Column, i: Column) -> Column:
            start = done["at"] + F.char_length(F.get(pieces, i))
            end = start + F.char_length(F.get(values, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), first, add, lambda done: done["out"])

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda values: F.when(F.size(values) == 0, none).otherwise(
            let(F.split(text, pattern, -1), lambda pieces: place(pieces, values))
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def term(i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(0), F.char_length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + term(i)) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.try_cast("double") <= 255),
    "card": lambda v: F.char_length(_digits(v)).between(14, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.char_length(_digits(v)).between(10, 15),
}


def known_spans(text: Column) -> Column:
    """Entities of the four known formats: array of start, rank (place in KINDS), end and value, in order."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")

    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(_located(text, _PATTERNS[kind]), lambda m: _VALID[kind](m["value"]))
        ranked = F.transform(
            valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value"))
        )
        sign = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
        return F.when(sign.get(kind, text.rlike("[0-9]")), ranked).otherwise(none)

    return F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(_PATTERNS))))


def _context(text: Column, start: Column) -> Column:
    """The two words before a position, digits as 0; empty if there are fewer."""
    begin = F.greatest(start - _CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, begin + 1, start - begin)
    return F.regexp_replace(F.lower(F.regexp_extract(before, _CONTEXT, 1)), "[0-9]", "0")


def _observed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """row, id, known (spans) and mentions: every identifier and known entity with its context."""
    text = F.col("text")
    mention = "array<struct<start:int,end:int,value:string,context:string,seed:int>>"
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    located = rows.select(
        "*",
        F.explode(
            F.array(
                F.struct(
                    known_spans(text).alias("known"),
                    F.when(text.rlike("[0-9]"), _located(text, _IDENTIFIER)).alias("identifiers"),
                )
            )
        ).alias("found"),
    )

    def mentioned(start: Column, end: Column, value: Column, seed: Column) -> Column:
        return F.struct(
            start.alias("start"), end.alias("end"), value.alias("value"),
            _context(F.col("text"), start).alias("context"), seed.alias("seed"),
        )

    secret = F.lit(KINDS.index("secret"))
    known = F.transform("found.known", lambda m: mentioned(m["start"], m["end"], m["value"], m["rank"]))
    free = F.filter(
        "found.identifiers",
        lambda m: ~F.exists("found.known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])),
    )
    others = F.transform(
        free, lambda m: mentioned(m["start"], m["end"], m["value"], F.when(m["value"].rlike(_SECRET_SEED), secret))
    )
    return located.select(
        "row",
        "id",
        F.transform("found.known", lambda m: F.struct(m["start"], m["rank"], m["end"])).alias("known"),
        F.concat(known, F.coalesce(others, F.array().cast(mention))).cast(mention).alias("mentions"),
    )


def trusted_patterns(mentions: DataFrame, confidence: Confidence = Confidence()) -> DataFrame:
    """context and kind (rank in KINDS) of the patterns whose score is high enough.

    ``mentions`` has one row per mention: value, context and seed (rank, or
    null where the format says nothing). Edges are distinct pairs of context
    and value, so an identifier repeated in many copies counts once.
    """
    edges = (
        mentions.filter("context <> ''")
        .groupBy("context", "value")
        .agg(F.max("seed").alias("seed"))
        .persist()
    )
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    scored = edges.filter("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    scored = scored.distinct()
    for _ in range(confidence.rounds):
        patterns = (
            edges.select("context", "value")
            .join(scored, "value")
            .groupBy("context", "kind")
            .agg(F.sum("score").alias("good"), F.count_if(F.col("score") == 1.0).alias("seeds"))
            .join(sizes, "context")
            .select("context", "kind", "seeds", (F.col("good") / F.col("values")).alias("score"))
            .filter(F.col("seeds") >= confidence.support)
        )
        reached = edges.filter("seed IS NULL").join(patterns, "context").groupBy("value", "kind")
        scored = (
            edges.filter("seed IS NOT NULL")
            .select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
            .distinct()
            .unionByName(reached.agg((F.max("score") * 0.99).alias("score")))
        )
    return patterns.filter(F.col("score") >= confidence.score).select("context", "kind")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", confidence: Confidence = Confidence()
) -> DataFrame:
    """One row per document: id, known and spans (arrays of start, rank in KINDS, end).

    ``known`` holds the entities of the four known formats, ``spans`` those and
    the ones that trusted patterns reveal. Null texts count as empty. The texts
    are read once; mentions are written to the shared folder, and scoring reads
    only them.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "personal-data")
    _observed(docs, id_col, text_col).write.mode("overwrite").parquet(path)
    observed = spark.read.parquet(path)
    mentions = observed.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = trusted_patterns(mentions, confidence)
    revealed = (
        mentions.filter(F.col("seed").isNull() | (F.col("seed") == KINDS.index("secret")))
        .join(trusted, "context")
        .groupBy("row", "start", "end")
        .agg(F.max("kind").alias("rank"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "rank", "end")).alias("revealed"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return observed.join(revealed, "row", "left").select(
        "id", "known", F.array_sort(F.concat("known", F.coalesce("revealed", none))).alias("spans")
    )


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )
