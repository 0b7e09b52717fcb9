"""Disguised spellings and held-out accuracy. The insults and labels are made up for the test."""

from __future__ import annotations

import random

import pytest

from fanlens.llm import toxicity
from tests.llm.cases import prose

INSULTS = ["blockhead", "numbskull", "lowlife"]


@pytest.fixture(scope="module")
def costs(spark):
    texts = [(" ".join([prose(i, 200), *INSULTS]),) for i in range(20)]
    return toxicity.letter_costs(spark.createDataFrame(texts, "text string"))


@pytest.mark.parametrize("hidden", ["bl0ckh3ad", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d", "blooockhead", "bl0ckhe@d"])
def test_restores_disguised_words(costs, hidden):
    assert toxicity.restore(hidden, costs.tolist()) == "blockhead"


def test_unseen_disguises_are_scored_and_clean_texts_left_alone(spark, costs):
    pick = random.Random(5)
    rows = [(i, f"{prose(i, 60)} {pick.choice(INSULTS) if i % 3 == 0 else ''}", int(i % 3 == 0)) for i in range(120)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "doc_id int, text string, toxic int"), costs)
    texts = [
        (1, prose(900, 80) + " such a numb5kull!"), (2, prose(901, 80) + "\nyou l o w l i f e"),
        (3, prose(902, 80)), (4, None), (5, ""), (6, "9" * 5000 + "a"),
    ]
    scored = toxicity.score(spark.createDataFrame(texts, "doc_id int, text string"), costs, lexicon).collect()
    assert {r.id: r.score >= 0.7 for r in scored} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}


def test_rare_insults_are_learned_despite_wrong_labels(spark, costs):
    """200 insults, each in 15 of 15,000 texts; one toxic text in 50 is labelled clean."""
    pick = random.Random(8)
    insults = ["".join(pick.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(200)]
    rows = [(f"{prose(i, 15)} {insults[i % 200]}", int(i % 50 != i // 200)) for i in range(3000)]
    rows += [(prose(i, 15), 0) for i in range(3000, 15_000)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"), costs)
    texts = [(i, f"{prose(20_000 + i, 40)} {insults[i] if i < 200 else ''}") for i in range(600)]
    found = toxicity.score(spark.createDataFrame(texts, "doc_id int, text string"), costs, lexicon).filter("score >= 0.7")
    flagged = {r.id for r in found.collect()}
    assert len(flagged & set(range(200))) >= 190
    assert len(flagged - set(range(200))) <= 4


@pytest.mark.parametrize("end", ["", "\n", "\nnext line"])
def test_spaced_words_are_read_on_a_line_of_their_own_in_long_texts(end):
    text = f"{prose(30, 60)}\nd i e{end}"
    assert "die" in toxicity.document_words(text, {"d i e": ("die",)} | dict.fromkeys(text.split(), ()))
