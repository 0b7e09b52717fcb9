"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule. A policy is a named, versioned set of rules, so
trying another policy, or asking what each rule costs, reads only the ledger
and never the texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import WHITE, let, text_or_empty

_SPACES = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """``fails``: an SQL condition over the ledger's measurements."""

    name: str
    fails: str


#: The order gives each rule its bit, so new rules go at the end.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeats_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("repeats_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
)
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repeats_phrases"),
    "web-1": ("too_short", "repeats_phrases", "many_symbols", "odd_word_length", "repeats_lines"),
}


def _words(text: Column) -> Column:
    core = F.btrim(text, F.lit(WHITE))
    return F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, _SPACES))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Windows are sorted by hash with their positions, so equal ones are
    neighbours. Then each repeated window, in text order, adds the words that
    the one before it has not covered yet.
    """

    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(h) - 2),
            lambda i: F.struct(
                F.xxhash64(F.get(h, i - 1), F.get(h, i), F.get(h, i + 1)).alias("h"), i.alias("at")
            ),
        )

    def repeated(found: Column) -> Column:
        here = lambda k: F.get(found, k)["h"]
        marked = F.filter(found, lambda w, k: (w["h"] == here(k - 1)) | (w["h"] == here(k + 1)))
        return F.array_sort(F.transform(marked, lambda w: w["at"]))

    def covered(positions: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            positions,
            nothing,
            lambda done, at: F.struct(
                (at + 2).alias("end"), (done["n"] + at + 2 - F.greatest(done["end"], at - 1)).alias("n")
            ),
            lambda done: done["n"],
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    count = let(hashes, lambda h: let(F.sort_array(windows(h)), lambda found: covered(repeated(found))))
    return F.when(F.size(words) < 4, 0).otherwise(count)


def ledger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per document: id, the measurements and ``failures`` (bit i: rule i failed).

    Null and empty texts have no words and one empty line.
    """
    text = text_or_empty(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    measured = let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    counted = let(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.explode(F.array(F.struct(measured.alias("words"), counted.alias("lines")))).alias("m"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ).select("id", "m.words.*", "m.lines.*", "n_symbols")
    bits = [F.when(F.expr(rule.fails), 1 << i).otherwise(0) for i, rule in enumerate(rules)]
    return rows.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(policy: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes all rules of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablation(rows: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger shrinks to one row per set of failed rules first.
    """
    mask = policy_mask(policy, rules)
    sets = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    bits = [
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
        for i, rule in enumerate(rules)
        if mask >> i & 1
    ]
    return (
        sets.select("failed", "n", F.explode(F.array(*bits)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
        )
    )


def keep_passing(
    docs: DataFrame, policy: str = "web-1", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns, in one pass."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
    return ledger(packed, "row", "text", rules).filter(passes(policy, rules)).select("id.*")
