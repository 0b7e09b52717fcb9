"""URL rules, quality policies, shard tables and target shares against their definitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fanlens.llm import jobs, line_dedup, mixing, near_dedup, personal_data, quality_ledger, shard_table, url_rules
from tests.llm.cases import prose

URLS = [
    None, "", "no scheme", "http://a.NET/x", "http://a.net", "http://notnet.com/net/", "https://www.example.net/en/1?q#f",
    "https://example.net/de/1", "ftp://Example.com/de/", "http://xexample.com/de/1", "http://b.org/fr/?x://y", "http://b.org/en/",
    "http://m.casino-win.example.com/en/1", "http://u:p@h.net:80/a\nb", "http://free-bets.io", "http://x.org/fr",
]
SITE = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def expected_rule(host: str, path: str) -> tuple[str | None, str | None]:
    fits = [(h + p, v) for (h, p), v in SITE.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return max(fits, key=lambda r: len(r[0]), default=(None, None))


def test_url_verdicts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        ends = [rest.find(c) for c in "/?#" if c in rest] or [len(rest)]
        host, tail = rest[: min(ends)].lower(), rest[min(ends) :]
        path = tail.partition("#")[0].partition("?")[0]
        rule, verdict = expected_rule(host, path)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert verdict in (None, found[i].verdict)
    assert found[12].verdict == found[14].verdict == "block" and found[0].verdict == "allow"


def test_rules_from_a_table_and_hosts_that_end_in_casino(spark):
    urls = spark.createDataFrame([(1, "http://best-casino.com/"), (2, "http://plain.org/")], "page_id int, url string")
    table = spark.createDataFrame([("||plain.org^", "block", 0)], "pattern string, verdict string, rank int")
    assert {r.id: r.verdict for r in url_rules.judge(urls, url_rules.SPAM_RULES).collect()} == {1: "block", 2: None}
    assert {r.id: r.verdict for r in url_rules.judge(urls, table).collect()} == {1: None, 2: "block"}


def test_rarest_token_indexes_a_rule():
    assert url_rules.literal_tokens("||example.net/en/") == {"example", "net", "en"}
    assert url_rules.literal_tokens("banner") == set()
    assert url_rules.literal_tokens("/ads*banner/x") == set()


def test_slots_are_even_and_stable():
    shards = [f"s{i}" for i in range(10)]
    before, after = shard_table.fill_slots(shards, 1009), shard_table.fill_slots(shards[:9], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.25 * 1009
    with pytest.raises(ValueError):
        shard_table.fill_slots(shards, 1000)


def test_ablation_counts_documents_only_one_rule_rejects(spark):
    texts = ["short", prose(1, 80), prose(2, 80) + " #" * 60, "# $ %"]
    rows = quality_ledger.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    found = {r.rule: (r.failed, r.only_this_rule) for r in quality_ledger.ablation(rows, "web-1").collect()}
    assert found["too_short"] == (2, 1)
    assert found["many_symbols"] == (2, 1)


def test_filters_return_the_columns_they_got(spark):
    texts = [None, "", prose(1, 200), prose(1, 200).upper(), prose(1, 200) + " end", prose(2, 200)]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", 1, i, "row") for i, t in enumerate(texts)],
        "doc_id bigint, text string, lang string, source string, n_chars int, id int, node string",
    )
    from fanlens.llm import exact_dedup

    assert {r.doc_id for r in quality_ledger.keep_passing(docs).collect()} == {2, 3, 4, 5}
    assert {r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()} == {1, 3, 4, 5}
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == {0, 2, 5}
    for keep in (quality_ledger.keep_passing, exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates, mixing.repeat_documents):
        assert keep(docs).schema.names == docs.schema.names
        assert keep(docs.limit(0)).isEmpty()


def test_targets_stop_at_two_copies():
    target = mixing.share_targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert target["a"] == 20 and target["c"] == 0 and target["b"] == 200
    assert sum(target.values()) == pytest.approx(1.5 * 1110)


def test_context_reveals_unseen_identifiers(spark):
    """All keys here are made up for the test."""
    known = [f"my access key: {i:032x} end" for i in range(5)]
    texts = [*known, "my access key: Zx-99-unusual_7 end", "room number is Zx-99-unusual_8"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r.id: r.s for r in found.select("id", personal_data.describe(F.col("spans")).alias("s")).collect()}
    assert spans[5] == "secret:15:30" and spans[6] == "" and spans[0] == "secret:15:47"


def test_first_document_can_keep_a_shared_line(spark):
    texts = [(i, f"own {i}\nShared line") for i in range(4)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    cut = line_dedup.drop_shared_lines(docs, min_docs=2, keep_first=True, bits=16)
    assert {r.id: r.kept_text for r in cut.collect()} == {0: texts[0][1], 1: "own 1", 2: "own 2", 3: "own 3"}
