"""The stages from documents to token ids."""

from __future__ import annotations

import hashlib

import pyarrow as pa

import corpus_pipeline
from fanlens.llm import byte_bpe
from fanlens.session import small_batches


def test_token_ids_are_stored_before_they_are_decoded(spark, monkeypatch, capsys):
    decode = byte_bpe.decode

    def explained(encoded, *rest):
        encoded.explain()
        return decode(encoded, *rest)

    monkeypatch.setattr(byte_bpe, "decode", explained)
    docs = spark.createDataFrame([(1, "web", "Two words"), (2, None, None)], "doc_id long, source string, text string")
    found = {(r.doc_id, r.source): (len(r.ids) > 0, r.decoded_sha256) for r in corpus_pipeline.tokens(spark, docs, "").collect()}
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "MapInArrow" not in plan
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("Two words", "")}
    assert found == {(1, "web"): (True, digest["Two words"]), (2, None): (False, digest[""])}


def test_small_batches_hold_only_meanwhile(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    def largest() -> int:
        return max(r.n for r in spark.range(0, 3000, 1, 1).mapInArrow(sizes, "n long").collect())

    before = largest()
    with small_batches(spark, 500):
        assert largest() == 500
    assert largest() == before > 500
