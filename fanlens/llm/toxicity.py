"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``s t u p i d`` or ``looooser``. A noisy
channel explains such text: each sign may stand for a letter it resembles, for
itself or for nothing, and repeated letters may be surplus. A lattice holds all
readings; the Viterbi path under a character trigram model of the corpus is the
restored text. Words of the plain and the restored text are then scored with
weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Set
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import text_or_empty

#: Letters that digits and signs stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
_SEPARATORS = " .-_*/~"
#: Costs in nats: a look-alike, a dropped sign, a dropped separator, and a dropped repeat in a run of two or of more.
_SWAP, _NOISE, _SPLIT, _REPEAT, _LONG_REPEAT = 1.0, 9.0, 0.5, 9.0, 1.0
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_LEFT, _RIGHT = ".,;:?\"'()[]{}<>*#%&|-_=", ".,;:?\"'()[]{}<>*#%&|-_=!$@+"
_CACHED_TOKENS = 300_000
#: Longest words that near copies of a text are known by.
_FAMILY = 3
#: Log odds that a word needs, and those of a stem, which takes in unrelated words too.
_DECISIVE, _DECISIVE_STEM = 1.2, 3.0
_LETTERS = 27
#: Numbers of first letters by which inflected forms of a word are known.
_STEMS = range(3, 8)


class Training(NamedTuple):
    """``rows``: labelled documents to learn from at most, chosen by a hash of their id.

    A word counts if ``support`` toxic documents hold it, and more of them than
    chance explains: ``chance`` bounds the number of words expected to pass though
    they have nothing to do with toxicity. ``words`` bounds the lexicon.
    """

    rows: int = 20_000
    support: int = 4
    chance: float = 0.05
    words: int = 10_000


class Lexicon(NamedTuple):
    """``prior``: log odds of a document without listed words; ``weights``: what each word adds."""

    prior: float
    weights: dict[str, float]


def letter_costs(texts: DataFrame) -> np.ndarray:
    """Costs of letter c after a and b: minus the log of its share in the whole corpus.

    Letter 0 stands for all but A to Z. At most 27 cubed rows reach the driver.
    """
    codes = np.zeros(256, np.int64)
    for i in range(26):
        codes[ord("a") + i] = codes[ord("A") + i] = i + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = codes[np.frombuffer(b"  " + text.as_py() + b" ", np.uint8)]
                total += np.bincount(c[:-2] * _LETTERS**2 + c[1:-1] * _LETTERS + c[2:], minlength=_LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "code bigint, n bigint")
    counts = np.full(_LETTERS**3, 0.1)
    for code, n in counted.groupBy("code").agg(F.sum("n")).collect():
        counts[code] += n
    cube = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return -np.log(cube / cube.sum(axis=2, keepdims=True))


def restore(observed: str, costs: list) -> str:
    """The likeliest plain reading of a lower-case string; words are separated by spaces.

    ``costs`` is ``letter_costs(...).tolist()``.
    """
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    run = 0
    for i, sign in enumerate(observed):
        run = run + 1 if i and observed[i - 1] == sign else 1
        again = run > 2 or observed[i + 1 : i + 2] == sign and run == 2
        options: list[tuple[str, float]] = [(letter, _SWAP) for letter in LOOKALIKES.get(sign, "")]
        if "a" <= sign <= "z":
            options = [(sign, 0.0)]
            if run > 1:
                options.append(("", _LONG_REPEAT if again else _REPEAT))
        elif sign in _SEPARATORS:
            options = [("", _SPLIT), (" ", _SPLIT)]
        else:
            options.append(("", _NOISE))
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            for letter, extra in options:
                if letter == " " and b == 0:
                    letter = ""
                c = ord(letter) - 96 if letter > " " else 0
                state = (b, c) if letter else (a, b)
                total = cost + extra + (costs[a][b][c] if letter else 0.0)
                if state not in following or total < following[state][0]:
                    following[state] = (total, text + letter)
        paths = following
    return min((cost + costs[a][b][0], text) for (a, b), (cost, text) in paths.items())[1].strip()


class Readings(dict):
    """Words that a token stands for, with their stems: its plain reading and, if it looks disguised, the restored one.

    ``wanted``: the only words to tell of, if not all.
    """

    def __init__(self, costs: np.ndarray, wanted: Set[str] | None = None):
        self._costs, self._wanted = costs.tolist(), wanted

    def __missing__(self, token: str) -> tuple[str, ...]:
        core = token.lstrip(_LEFT).rstrip(_RIGHT)
        found = {core}
        if any("a" <= c <= "z" for c in core):
            if not core.isalpha() or re.search(r"(.)\1\1", core):
                found.update(restore(core, self._costs).split())
        found |= {f"{word[:n]}*" for word in found for n in _STEMS if len(word) > n}
        words = tuple(sorted(found - {""} if self._wanted is None else found & self._wanted))
        if len(self) >= _CACHED_TOKENS:
            self.clear()
        self[token] = words
        return words


def document_words(text: str, readings: Readings) -> set[str]:
    """Distinct words of a text in all readings, spaced-out words included."""
    text = text.lower()
    words = set(chain.from_iterable(map(readings.__getitem__, set(text.split()))))
    for run in _SPACED.finditer(text):
        words.update(readings[run.group()])
    return words


def learn(labelled: DataFrame, costs: np.ndarray, training: Training = Training()) -> Lexicon:
    """Word weights from columns text and toxic (0 or 1).

    Near copies would let one text's rare words pass for evidence. Documents
    with the same longest words are therefore counted once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = Readings(costs)
        for batch in batches:
            words = [sorted(document_words(text.as_py(), readings)) for text in batch.column(0)]
            family = [" ".join(sorted(w, key=lambda x: (-len(x), x))[:_FAMILY]) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(family, pa.string()), batch.column(1), pa.array(words, pa.list_(pa.string()))],
                ["family", "toxic", "words"],
            )

    rows = labelled.select(text_or_empty("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    families = (
        rows.mapInArrow(read, "family string, toxic int, words array<string>")
        .groupBy("family")
        .agg(F.max(F.struct("toxic", "words")).alias("doc"))
        .select("doc.*")
        .persist()
    )
    documents, toxic = families.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (toxic + 0.5) / (documents + 1)
    held = (
        families.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .filter(F.col("n") >= training.support)
        .persist()
    )
    # Chernoff's bound: so many toxic documents among n have at most the chance exp(-surprise).
    bad, clean = F.col("bad"), F.col("n") - F.col("bad")
    surprise = bad * F.log(bad / (F.col("n") * rate)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("n") * (1 - rate)))
    ).otherwise(0.0)
    counted = (
        held.filter((bad >= training.support) & (bad > rate * F.col("n")))
        .filter(surprise > math.log(max(held.count(), 1) / training.chance))
        .filter(
            F.log((bad + 0.5) / (clean + 0.5)) > F.when(F.endswith("word", F.lit("*")), _DECISIVE_STEM).otherwise(_DECISIVE)
        )
        .orderBy(F.desc(surprise), "word")
        .limit(training.words)
        .collect()
    )
    held.unpersist()
    families.unpersist()
    prior = math.log((toxic + 0.5) / (documents - toxic + 0.5)) if documents else -2.0
    # Only words that settle the matter count: weak evidence adds up in long texts.
    weights = {word: math.log((bad + 0.5) / (n - bad + 0.5)) - prior for word, bad, n in counted}
    return Lexicon(min(prior, -1.0), weights)


def score(
    docs: DataFrame, costs: np.ndarray, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id and score from 0 to 1. Null texts count as empty and score the prior."""

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        readings = Readings(costs, lexicon.weights.keys())
        for texts in parts:
            found = (sorted(document_words(text, readings)) for text in texts)
            evidence = [lexicon.prior + sum(map(lexicon.weights.__getitem__, words)) for words in found]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(evidence, float), -50, 50))))

    return docs.select(F.col(id_col).alias("id"), toxicity(text_or_empty(text_col)).alias("score"))


def train(
    docs: DataFrame, labels: DataFrame, costs: np.ndarray, id_col: str = "doc_id", training: Training = Training()
) -> Lexicon:
    """Learn from the documents that ``labels`` (id and toxic) covers, ``training.rows`` at most."""
    chosen = (
        labels.filter(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(training.rows)
    )
    return learn(docs.select(id_col, "text").join(F.broadcast(chosen), id_col), costs, training)
