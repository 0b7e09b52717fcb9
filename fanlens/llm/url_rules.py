"""URL filtering by pattern rules, indexed by their rarest literal token.

A rule's pattern uses a small filter syntax over ``host + path``:

* ``||`` at the start anchors the pattern at a host label, so the rule fits the
  host and all its subdomains;
* ``^`` stands for a separator (any character but letters, digits, ``_``, ``-``,
  ``.`` and ``%``) or the end;
* ``*`` stands for any characters; all others stand for themselves.

Every rule is filed under the one literal token in it that the URLs themselves
hold least often. A URL's tokens fetch candidate rules, and only those run
their regular expressions. Rules without a usable token are tried on every URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = r"[a-z0-9]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """``rank``: the fitting rule of the highest rank decides; then the longest, then the first."""

    pattern: str
    verdict: str
    rank: int = 0


#: Hosts and paths that carry gambling, adult, pharmacy, advertising and spam pages.
SPAM_RULES = [
    UrlRule(f"||{name}", "block")
    for name in (
        "casino-*", "*-casino^", "*-casino.", "free-bets^", "free-bets.", "poker-*", "adult-*", "xxx-*",
        "cheap-pills^", "cheap-pills.", "ads-track^", "ads-track.", "spam-farm^", "spam-farm.",
    )
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _UPPER.lower()), path


def _regex(pattern: str) -> str:
    anchored = pattern.startswith("||")
    marks = {"*": ".*", "^": r"(?:[^A-Za-z0-9_.%-]|$)"}
    body = "".join(marks.get(c) or re.escape(c) for c in pattern.removeprefix("||"))
    return (r"(?:[^/]*\.)?" if anchored else ".*?") + body


def literal_tokens(pattern: str) -> set[str]:
    """Tokens that any fitting URL must hold as whole tokens."""
    text = pattern.removeprefix("||").lower()
    found = set()
    for m in re.finditer(_TOKEN, text):
        starts = m.start() > 0 or pattern.startswith("||")
        if starts and m.end() < len(text) and "*" not in text[max(0, m.start() - 1) : m.end() + 1]:
            found.add(m.group())
    return found


def _token_counts(urls: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """How often the URLs hold each of the rules' tokens: one row per token comes back."""
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    found = urls.select(F.explode(F.regexp_extract_all(F.lower("url"), F.lit(_TOKEN), F.lit(0))).alias("token"))
    return dict(found.join(F.broadcast(wanted), "token").groupBy("token").count().collect())


def judge(urls: DataFrame, rules: list[UrlRule] | DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per URL: id, host, path, the deciding ``pattern`` and its ``verdict``.

    Both are null where no rule fits. ``rules`` may be a table with the columns
    pattern, verdict and rank. The rules are shipped to every task, as
    filter lists of up to some 100,000 rules can be.
    """
    if isinstance(rules, DataFrame):
        rules = [UrlRule(*row) for row in rules.select(*UrlRule._fields).orderBy(*UrlRule._fields).collect()]
    host, path = url_parts(F.col(url_col))
    rows = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("url", F.concat("host", "path"))
    tokens = {rule: literal_tokens(rule.pattern) for rule in rules}
    counts = _token_counts(rows, set().union(*tokens.values())) if any(tokens.values()) else {}
    index: dict[str | None, list[int]] = {}
    for i, rule in enumerate(rules):
        rarest = min(tokens[rule], key=lambda t: (counts.get(t, 0), t), default=None)
        index.setdefault(rarest, []).append(i)

    @F.pandas_udf("int")
    def deciding(url: pd.Series) -> pd.Series:
        compiled: dict[int, re.Pattern] = {}
        find = re.compile(_TOKEN).findall

        def fits(i: int, text: str) -> bool:
            if i not in compiled:
                compiled[i] = re.compile(_regex(rules[i].pattern), re.DOTALL)
            return bool(compiled[i].match(text))

        def best(text: str) -> int | None:
            keys = [None, *set(find(text.lower()))]
            found = [i for key in keys for i in index.get(key, ()) if fits(i, text)]
            return max(found, key=lambda i: (rules[i].rank, len(rules[i].pattern), -i), default=None)

        return pd.Series([best(text) for text in url], dtype="Int32")

    described = urls.sparkSession.createDataFrame(
        [(i, rule.pattern, rule.verdict) for i, rule in enumerate(rules)],
        "decided int, pattern string, verdict string",
    )
    return (
        rows.withColumn("decided", deciding("url"))
        .join(F.broadcast(described), "decided", "left")
        .select("id", "host", "path", "pattern", "verdict")
    )
