"""Near-duplicates in buckets that hold more texts than one round has pivots."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from fanlens.llm import near_dedup
from tests.llm.cases import prose


def test_large_groups_stay_whole_and_shared_passages_link_nothing(spark):
    base, passage = prose(1, 300).split(), prose(2, 200)
    copies = [" ".join([*base[: 3 * i], f"edit{i}", *base[3 * i + 1 :]]) for i in range(80)]
    quoting = [f"{passage}\n{prose(100 + i, 90)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(copies + quoting)), "doc_id int, text string")
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.id: (r.class_id, r.class_size) for r in found} == {
        i: (0, 80) if i < 80 else (i, 1) for i in range(140)
    }
    assert {r.id for r in found if r.kept} == {0, *range(80, 140)}


def test_a_chain_of_links_joins_texts_whose_pivots_differ(spark):
    words = prose(3, 440).split()
    chain = [" ".join(words[8 * i : 8 * i + 200]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id int, text string")
    assert {(r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect()} == {(0, 30)}


def test_an_edited_copy_of_one_copy_joins_a_group_of_thousands(spark):
    """Each further edited text is 0.82 similar to one copy and less than 0.8 to all others."""
    base = prose(4, 200).split()
    copies = [[*base[: i % 160], f"edit{i}", *base[i % 160 + 1 :]] for i in range(2500)]
    further = [[*copy[:180], *(f"more{i}x{k}" for k in range(15)), *copy[195:]] for i, copy in enumerate(copies[:150])]
    docs = spark.createDataFrame(list(enumerate(map(" ".join, copies + further))), "doc_id int, text string")
    assert {(r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect()} == {(0, 2650)}


def test_pairs_are_found_among_many_texts_with_a_long_shared_passage(spark):
    """All texts are 0.75 alike, and each of the first 200 is 0.83 similar to the one 1,000 places on."""
    passage = prose(5, 171).split()
    texts = []
    for i in range(1200):
        own = [f"own{i % 1000}x{k}" for k in range(11)]
        texts.append(" ".join([*passage, *own, *(f"rest{i}x{k}" for k in range(18))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (i % 1000, 2 if i % 1000 < 200 else 1) for i in range(1200)}


def test_texts_that_meet_by_chance_need_no_shuffled_shingles(spark, tmp_path):
    """80 texts are quoted whole in a longer one, and some share a bucket with it; 80 have near copies."""
    texts = []
    for i in range(160):
        words = prose(1000 + i, 200).split()
        texts += [words, [*words[: 200 if i < 80 else 190], *prose(2000 + i, 300 if i < 80 else 10).split()]]
    docs = spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id int, text string")
    sketch = near_dedup.Sketch()
    bands = near_dedup.band_keys(docs, "doc_id", "text", sketch)
    roots = near_dedup.linked_classes(docs, bands, "text", sketch, str(tmp_path))
    linked = bands.join(roots, "node").groupBy("root").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()
    assert sorted(r.ids for r in linked) == [[2 * i, 2 * i + 1] for i in range(80, 160)]
    assert spark.read.parquet(f"{tmp_path}/telling").isEmpty()


def test_a_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("node"), "id")
    found = {r.id for r in near_dedup._likely_among(rows, rows.filter("id % 10 = 0").select("node")).collect()}
    assert found >= set(range(0, 20_000, 10))
    assert len(found) < 2_050


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([prose(i, 400).encode() for i in range(2000)], pa.binary())
    tracemalloc.start()
    for start, end in near_dedup._pieces(texts):
        near_dedup._band_keys(texts.slice(start, end - start), near_dedup.Sketch())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40_000_000


def test_new_links_join_known_classes(spark, tmp_path):
    roots = spark.createDataFrame([("a", "a"), ("b", "a"), ("d", "d"), ("e", "d"), ("x", "x"), ("y", "x")], "node string, root string")
    links = spark.createDataFrame([("e", "b"), ("y", "k"), ("n", "m"), ("a", "b")], "node string, other string")
    joined = near_dedup.joined_classes(roots, links, str(tmp_path))
    assert sorted(map(tuple, joined.collect())) == sorted([*zip("abde", "aaaa"), *zip("kxy", "kkk"), *zip("mn", "mm")])
