"""Ingest operators on small hand-made rows and against brute-force Python
readings of the stored tables (odd rows included)."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanlens.operators import ingest
from fanlens.schemas import MESSAGE

UTC = dt.timezone.utc


def _messages(spark, values):
    rows = [
        (None, None if v is None else bytearray(v), "t", 0, i, dt.datetime(2025, 3, 3, 6, 0, 5, tzinfo=UTC))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE)


def python_reason(value: bytes | None):
    """The first failing test of a raw message, read with Python's json."""
    if value is None:
        return "json", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "json", None
    if not isinstance(obj, dict):
        return "json", None
    t = obj.get("__time")
    if not isinstance(t, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", t):
        return "time", None
    try:
        ts = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "time", None
    if not isinstance(obj.get("id"), str) or obj["id"] == "":
        return "id", None
    v = obj.get("v")
    if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
        return "v", None
    if not isinstance(obj.get("agent"), str):
        return "agent", None
    return None, (ts, obj["id"], float(v), obj["agent"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_messages_match_python_json(spark, request, which):
    d = request.getfixturevalue(which)
    path = os.path.join(d, "messages.parquet")
    got = {
        (r["partition"], r["offset"]): r
        for r in ingest.classify_messages(spark.read.parquet(path))
        .select("partition", "offset", "reason", "__time", "id", "v", "agent")
        .collect()
    }
    rows = pq.read_table(path).to_pylist()
    assert len(got) == len({(r["partition"], r["offset"]) for r in rows})
    for row in rows:
        reason, reading = python_reason(row["value"])
        g = got[(row["partition"], row["offset"])]
        assert g["reason"] == reason, (row["value"], g["reason"], reason)
        if reading is not None:
            assert (g["__time"].replace(tzinfo=None), g["id"], g["v"], g["agent"]) == reading


def test_message_reject_reasons(spark):
    # Made-up raw messages, one per way of failing.
    values = [
        b'{"__time":"2025-03-03T06:00:01Z","id":"Fan1RPM","v":2100.5,"agent":"agent-1"}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","v":,}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","v":"12.5","agent":"x"}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","agent":"x"}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","v":NaN,"agent":"x"}',
        b'{"__time":"2025-03-03 06:00:01Z","id":"a","v":1,"agent":"x"}',
        b'{"__time":"2025-03-0\xff3T06:00:01Z","id":"a","v":1,"agent":"x"}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"","v":1,"agent":"x"}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","v":1}',
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","v":1,"agent":""}',
        b'{ "__time" : "2025-03-03T06:00:01Z" , "id" : "a" , "v" : 1e2 , "agent" : "x", "site": "h" }',
        None,
    ]
    got = [r["reason"] for r in ingest.classify_messages(_messages(spark, values)).orderBy("offset").collect()]
    assert got == [None, "json", "v", "v", "v", "time", "encoding", "id", "agent", None, None, "json"]
    rejects = ingest.rejected_messages(ingest.classify_messages(_messages(spark, values))).collect()
    bad_utf8 = [r for r in rejects if r["reason"] == "encoding"][0]
    assert "\ufffd" in bad_utf8["value"]


def test_encode_then_decode_gives_the_row(spark):
    rows = [
        (dt.datetime(2025, 3, 3, 6, 0, 1, tzinfo=UTC), 'Fan"7 RPM\\', 2161.38, "agent-1"),
        (dt.datetime(2025, 3, 3, 6, 0, 2, tzinfo=UTC), "Fän2RPM", float("nan"), None),
        (dt.datetime(2025, 3, 3, 6, 0, 3, tzinfo=UTC), None, None, "AGENT-1 "),
        (dt.datetime(2025, 3, 3, 6, 0, 4, tzinfo=UTC), "x", 0.1 + 0.2, "a"),
    ]
    df = spark.createDataFrame(rows, "__time timestamp, id string, v double, agent string")
    encoded = ingest.encode_readings(df).collect()
    assert all(r["key"] is None for r in encoded)
    for (t, i, v, a), r in zip(rows, encoded):
        obj = json.loads(r["value"])
        assert list(obj) == ["__time", "id", "v", "agent"]
        assert obj["__time"] == t.strftime("%Y-%m-%dT%H:%M:%SZ")
        assert obj["id"] == i and obj["agent"] == a
        assert obj["v"] == (None if v is None or math.isnan(v) else v)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=1_700_000_000, max_value=1_800_000_000),
            st.text(min_size=1, max_size=12),
            st.floats(allow_nan=False, allow_infinity=False, width=64),
            st.text(max_size=8),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(
        [(dt.datetime.fromtimestamp(s, UTC), i, v, a) for s, i, v, a in rows],
        "__time timestamp, id string, v double, agent string",
    )
    msgs = ingest.encode_readings(df).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = ingest.accepted_messages(ingest.classify_messages(msgs)).select("__time", "id", "v", "agent")
    got = sorted((r["__time"].timestamp(), r["id"], r["v"], r["agent"]) for r in back.collect())
    want = sorted((float(s), i, v, a) for s, i, v, a in rows)
    assert got == want


def test_snapshot_positions_and_prefix(spark):
    # Made-up gateway snapshots: empty, five, seven and null arrays.
    def el(tag, v, t, s=True, r=""):
        return (tag, s, r, v, t)

    five = [el(f"Fan.Fans.Fan1RPM{i}", float(i), 1740990282361 + i) for i in range(5)]
    seven = [el("FanXFansXFan1RPM", 1.0, 1740990282999)] + [el("Fan_Fans_Fan2RPM", None, -1500, False, "BadCommunicationError")] * 6
    df = spark.createDataFrame(
        [("a", []), ("b", five), ("c", seven), ("d", None)],
        "file_name string, readResults array<struct<id:string,s:boolean,r:string,v:double,t:bigint>>",
    )
    flat = ingest.flatten_snapshots(df, "agent-9").orderBy("file_name", "pos").collect()
    assert [r["file_name"] for r in flat].count("b") == 5 and [r["file_name"] for r in flat].count("c") == 6
    assert flat[0]["id"] == "Fan1RPM0" and flat[0]["agent"] == "agent-9"
    assert flat[0]["__time"].replace(tzinfo=None) == dt.datetime(2025, 3, 3, 8, 24, 42)
    c_rows = [r for r in flat if r["file_name"] == "c"]
    assert c_rows[0]["id"] == "FanXFansXFan1RPM" and c_rows[1]["id"] == "Fan_Fans_Fan2RPM"
    assert c_rows[1]["v"] is None
    assert c_rows[1]["__time"].replace(tzinfo=None) == dt.datetime(1969, 12, 31, 23, 59, 58)
    every = ingest.flatten_all_positions(df).collect()
    assert len(every) == 12


def python_fields(line: str):
    try:
        obj = json.loads(line, parse_float=str, parse_int=str, parse_constant=str)
    except ValueError:
        return "", ""
    if not isinstance(obj, dict):
        return "", ""

    def text(x):
        if x is None:
            return ""
        if isinstance(x, str):
            return x
        return json.dumps(x, separators=(",", ":"))

    return text(obj.get("id")), text(obj.get("v"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_extract_json_fields_matches_python(spark, request, which):
    d = request.getfixturevalue(which)
    path = os.path.join(d, "edge_lines.parquet")
    got = {
        (r["log_file"], r["line_no"]): (r["id"], r["v"])
        for r in ingest.extract_json_fields(spark.read.parquet(path)).collect()
    }
    for row in pq.read_table(path).to_pylist():
        want = python_fields(row["line"])
        assert got[(row["log_file"], row["line_no"])] == want, row["line"]


def python_edge(line: str):
    try:
        obj = json.loads(line.rstrip())
    except ValueError:
        return "json"
    if not isinstance(obj, dict):
        return "json"
    if not isinstance(obj.get("id"), str) or obj["id"] == "":
        return "id"
    v = obj.get("v")
    if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
        return "v"
    return None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_edge_lines_match_python(spark, request, which):
    d = request.getfixturevalue(which)
    path = os.path.join(d, "edge_lines.parquet")
    got = {
        (r["log_file"], r["line_no"]): (r["reason"], r["id"], r["v"])
        for r in ingest.classify_edge_lines(spark.read.parquet(path)).collect()
    }
    for row in pq.read_table(path).to_pylist():
        reason = python_edge(row["line"])
        g = got[(row["log_file"], row["line_no"])]
        assert g[0] == reason, row["line"]
        if reason is None:
            obj = json.loads(row["line"])
            assert (g[1], g[2]) == (obj["id"], float(obj["v"]))


def test_drop_expired_keeps_early_and_boundary(spark):
    base = dt.datetime(2025, 3, 3, 6, 0, 0, tzinfo=UTC)
    rows = [(base, base + dt.timedelta(seconds=s)) for s in (-5, 0, 60, 60.5, 600)]
    df = spark.createDataFrame(rows, "__time timestamp, timestamp timestamp")
    kept = sorted(r["lateness_s"] for r in ingest.drop_expired(df, 60.0).collect())
    assert kept == [-5.0, 0.0, 60.0]


def test_union_agents_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "v int, agent string")
    b = spark.createDataFrame([("x", 1)], "agent string, v int")
    assert sorted(tuple(r) for r in ingest.union_agents(a, b).collect()) == [(1, "x")] * 3


def _python_accepted(path):
    out = []
    for row in pq.read_table(path).to_pylist():
        reason, reading = python_reason(row["value"])
        lateness = None
        if reading is not None:
            broker = row["timestamp"].replace(tzinfo=None) if row["timestamp"].tzinfo else row["timestamp"]
            lateness = (broker - reading[0]).total_seconds()
        out.append((row, reason, reading, lateness))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_archive_rows_match_python(spark, request, which):
    d = request.getfixturevalue(which)
    path = os.path.join(d, "messages.parquet")
    want = []
    for row in pq.read_table(path).to_pylist():
        if row["value"] is None:
            continue
        try:
            obj = json.loads(row["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue

        def text(name):
            return obj[name] if isinstance(obj.get(name), str) else None

        v = obj.get("v")
        number = isinstance(v, (int, float)) and not isinstance(v, bool) and not (isinstance(v, float) and math.isnan(v))
        t = text("__time")
        day = None
        if t is not None and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", t):
            try:
                day = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ").date()
            except ValueError:
                day = None
        want.append((t, text("id"), float(v) if number else None, text("agent"), day))
    got = [tuple(r) for r in ingest.archive_rows(spark.read.parquet(path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_decode_splits_every_message_once(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "messages.parquet"))
    accepted, rejected = ingest.decode_messages(msgs)
    assert accepted.count() + rejected.count() == msgs.count()
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= set(ingest.REJECT_REASONS)
    both = accepted.select("partition", "offset").intersect(rejected.select("partition", "offset"))
    assert both.count() == 0


def test_stamp_and_tag(spark):
    df = spark.createDataFrame([("Fan1RPM", 1.0)], "id string, v double")
    clock = F.lit(dt.datetime(2025, 3, 3, 6, 0, 1, 999000, tzinfo=UTC))
    out = ingest.tag_agent(ingest.stamp_time(df, clock), "agent-3").first()
    assert out["agent"] == "agent-3" and out["__time"].replace(tzinfo=None) == dt.datetime(2025, 3, 3, 6, 0, 1)


def test_inferred_schema_follows_the_data(spark):
    # Made-up messages: a number, a quoted number with an extra field, and junk.
    values = [
        b'{"__time":"2025-03-03T06:00:01Z","id":"a","v":1.5,"agent":"x"}',
        b'{"__time":"2025-03-03T06:00:02Z","id":"b","v":"2.5","agent":"y","site":"h"}',
        b"not json",
        None,
    ]
    out = ingest.infer_messages(_messages(spark, values))
    assert {"__time", "id", "v", "agent", "site"} <= set(out.columns)
    rows = out.orderBy("offset").collect()
    assert rows[0]["id"] == "a" and rows[1]["site"] == "h" and rows[2]["id"] is None and rows[3]["id"] is None


def test_only_one_json_object_is_accepted(spark):
    """Texts made up for the test: only the first and the last three are one object."""
    one = '{"__time":"2025-03-03T06:00:00Z","id":"a","v":1.50,"agent":"g"}'
    bad = [one + " junk", one + one, one.replace('"', "'"), one + "] [1", one + ',{"id":"b"}', "[" + one + "]"]
    good = [one, one + " ", '{"x":{"v":9},' + one[1:], '{"x":"},{",' + one[1:]]
    lines = spark.createDataFrame(list(enumerate(bad + good)), "n int, line string")
    fields = {r["n"]: (r["id"], r["v"]) for r in ingest.extract_json_fields(lines).collect()}
    assert [fields[i] for i in range(len(bad + good))] == [("", "")] * len(bad) + [("a", "1.50")] * len(good)
    edge = ingest.classify_edge_lines(lines)
    assert {r["n"] for r in edge.where("reason IS NULL").collect()} == set(range(len(bad), len(bad + good)))
    messages = lines.selectExpr("CAST(NULL AS BINARY) key", "CAST(line AS BINARY) value", "'t' topic", "0 partition", "CAST(n AS BIGINT) offset", "now() timestamp")
    kept = ingest.classify_messages(messages).where("reason IS NULL").collect()
    assert {r["offset"] for r in kept} == set(range(len(bad), len(bad + good)))


def test_nested_messages_are_inferred(spark):
    made = spark.createDataFrame([('{"a":{"b":{"c":1}},"d":[{"e":"x"}]}',)], "value string").selectExpr("CAST(value AS BINARY) value")
    row = ingest.infer_messages(made).first()
    assert row["a"]["b"]["c"] == 1 and row["d"][0]["e"] == "x"


GOOD = '{"__time":"2025-03-03T06:00:01Z","id":"F","v":1.5,"agent":"a","minv":1,"maxv":20}'


def test_only_a_text_that_is_one_object_is_accepted(spark):
    """The texts are made up; all but the first hold more or less than one JSON object."""
    texts = [GOOD, f"{GOOD} junk", f"{GOOD},64]", f"{GOOD}]", f"[{GOOD}]", f"{GOOD},{GOOD}", f'{GOOD},{{"_end":"x"}}', "null", "1"]
    texts += ['"a"', GOOD[:-1], GOOD.replace('"', "'")]
    values = spark.createDataFrame([(text,) for text in texts], "line string").withColumn("value", F.encode("line", "UTF-8"))
    for classify in (ingest.classify_edge_lines, ingest.classify_messages, ingest.decode_alert_messages):
        reasons = [r["reason"] for r in classify(values).collect()]
        assert reasons.count(None) == 1 and reasons.count("json") == len(texts) - 1
    fields = [tuple(r) for r in ingest.extract_json_fields(values.select("line")).collect()]
    assert fields.count(("F", "1.5")) == 1 and fields.count(("", "")) == len(texts) - 1


def test_an_object_as_value_is_rejected_as_value(spark):
    lines = spark.createDataFrame([('{"id": "F", "v": {"v": 3}}',)], "line string")
    assert [r["reason"] for r in ingest.classify_edge_lines(lines).collect()] == ["v"]
