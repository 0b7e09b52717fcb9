"""Each operator against a plain Python version of its definition, over odd rows and a stored table."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from fanlens.llm import jobs
from tests.llm.cases import COLUMNS, odd_rows

WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["odd rows", "stored rows", "no rows"])
def folder(request, spark, tmp_path_factory):
    """A folder with documents.parquet."""
    if request.param == "stored rows":
        return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    path = tmp_path_factory.mktemp("tables")
    made = odd_rows() if request.param == "odd rows" else []
    spark.createDataFrame(made, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, None, 1), (None, 0, 1)][: len(made)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def counted(frame, *columns) -> Counter:
    return Counter(map(tuple, frame.select(*columns).collect()))


def test_exact_duplicates(spark, folder, documents):
    groups = defaultdict(list)
    for doc_id, text, _ in documents:
        groups[text.translate(LOWER)].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for n, doc_id in enumerate(sorted(ids, key=lambda i: i != keep)):
            expected[doc_id, keep, len(ids), n == 0, sha(text)] += 1
    found = jobs.exact_duplicates(spark, folder)
    assert counted(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_token_ids(spark, folder, documents):
    tiktoken = pytest.importorskip("tiktoken")
    with open(f"{os.environ['TOKENIZER_DIR']}/{jobs.VOCABULARY}", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    codec = tiktoken.Encoding("own", pat_str=jobs.byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text, _ in documents:
        ids = codec.encode_ordinary(text)
        expected[doc_id, len(ids), sha(",".join(map(str, ids))), sha(text)] += 1
    assert counted(jobs.token_ids(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_shared_lines(spark, folder, documents):
    def keys(text):
        return [line.strip(WHITE).translate(LOWER) for line in text.split("\n")]

    held = Counter(key for _, text, _ in documents for key in set(keys(text)))
    expected = Counter()
    for doc_id, text, _ in documents:
        lines = text.split("\n")
        stay = [line for line, key in zip(lines, keys(text), strict=True) if not key or held[key] < 10]
        expected[doc_id, len(lines), len(lines) - len(stay), sha("\n".join(stay))] += 1
    assert counted(jobs.shared_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_quality_measurements(spark, folder, documents):
    expected = Counter()
    for doc_id, text, _ in documents:
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected[
            doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed
        ] += 1
    found = jobs.quality_verdicts(spark, folder)
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted(found, *names) == expected
    assert found.filter("base_failed AND kept").isEmpty()


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def test_personal_data(spark, folder, documents):
    expected = Counter()
    for doc_id, text, _ in documents:
        spans = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, (pattern, valid)) in enumerate(FORMATS.items())
            for m in re.finditer(pattern, text)
            if valid(m.group())
        ]
        n = Counter(kind for *_, kind in spans)
        expected[doc_id, *(n[k] for k in FORMATS), sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)))] += 1
    found = jobs.personal_data_spans(spark, folder)
    assert counted(found, "doc_id", *(f"n_{k}" for k in FORMATS), "base_sha256") == expected


def test_source_mix(spark, folder, documents):
    sizes, largest = Counter(), Counter()
    for _, text, source in documents:
        size = len(re.findall(WORD, text))
        sizes[source] += size
        largest[source] = max(largest[source], size)
    found = jobs.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len(re.findall(WORD, t))) for i, t, _ in documents)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    for source, target in {(r.source, r.target) for r in found}:
        assert target <= 2 * sizes[source]
        assert abs(taken[source] - target) <= 2 * largest[source]
    assert sum(target for _, target in {(r.source, r.target) for r in found}) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(found, key=str) == sorted(jobs.source_mix(spark, folder).collect(), key=str)


def test_near_duplicates_cover_every_pair_above_the_threshold(spark, folder, documents):
    def shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text, _ in documents]
    root = list(range(len(documents)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, text, _) in enumerate(documents):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if text == documents[j][1] or shared and shared >= 0.8 * (len(sets[i]) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    members = defaultdict(list)
    for i in range(len(documents)):
        members[find(i)].append(documents[i][0])
    expected = Counter()
    for ids in members.values():
        least = min((i for i in ids if i is not None), default=None)
        expected.update((i, least, len(ids)) for i in ids)
    found = jobs.near_duplicate_classes(spark, folder)
    assert counted(found, "doc_id", "class_id", "class_size") == expected
    assert found.filter("kept").count() == len(members)


def test_toxicity_scores_every_document(spark, folder, documents):
    found = jobs.toxicity_scores(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in documents)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)


def test_document_shards(spark, folder, documents):
    found = jobs.document_shards(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in documents)
    assert len({(r.doc_id, r.shard) for r in found if r.doc_id is not None}) == len({i for i, *_ in documents if i is not None})
