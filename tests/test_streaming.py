"""Streaming queries: restarts, late rows, empty batches and batch equality.

The topic is a folder of Parquet files; each test writes the files it needs
(split from the stored messages table, or made up) and feeds them in steps.
"""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fanlens.operators import detect, ingest
from fanlens.operators.archive import compact_archive, rebuild_readings
from fanlens.plans import streams
from fanlens.plans.streams import stored_table_stream
from fanlens.schemas import MESSAGE
from fanlens.sources.files import read_batches, stream_table, write_batch
from fanlens.streaming import queries as q
from fanlens.streaming.monitor import run_monitor, sink_counts

UTC = dt.timezone.utc


def split_messages(src: str, out: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(out, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def move_in(names, folder):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        os.rename(n, os.path.join(folder, os.path.basename(n)))


def accepted_stream(spark, folder):
    raw = stream_table(spark, folder, MESSAGE, max_files=1)
    return ingest.accepted_messages(ingest.classify_messages(raw))


def detect_all(spark, topic, folder, checkpoint, **options):
    """Run the detector over what the topic holds beyond the checkpoint, one file at a time."""
    q.run_to_end(q.start_alert_feed(accepted_stream(spark, topic), folder, checkpoint, **options))


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_detector_restart_equals_batch(spark, sf001, tmp_path):
    staged = split_messages(os.path.join(sf001, "messages.parquet"), str(tmp_path / "staged"), 6)
    topic = str(tmp_path / "topic")
    log, cp = str(tmp_path / "log"), str(tmp_path / "cp")
    move_in(staged[:3], topic)
    detect_all(spark, topic, log, cp)
    first = q.read_alert_table(spark, log).count()
    move_in(staged[3:], topic)
    for _ in range(2):
        detect_all(spark, topic, log, cp)
    batch = detect.tumbling_alerts(
        ingest.accepted_messages(ingest.classify_messages(spark.read.parquet(os.path.join(sf001, "messages.parquet"))))
    )
    final = q.read_alert_table(spark, log)
    assert first <= final.count()
    assert rows(final) == rows(batch)


def test_ingest_restart_adds_no_duplicates(spark, sf001, tmp_path):
    staged = split_messages(os.path.join(sf001, "messages.parquet"), str(tmp_path / "staged"), 4)
    topic = str(tmp_path / "topic")
    table, quarantine, cp = str(tmp_path / "readings"), str(tmp_path / "quarantine"), str(tmp_path / "cp")
    move_in(staged[:2], topic)
    q.run_to_end(q.start_reading_ingest(stream_table(spark, topic, MESSAGE, max_files=1), table, quarantine, cp))
    move_in(staged[2:], topic)
    for _ in range(2):
        q.run_to_end(q.start_reading_ingest(stream_table(spark, topic, MESSAGE, max_files=1), table, quarantine, cp))
    got = q.read_readings_table(spark, table)
    all_msgs = spark.read.parquet(os.path.join(sf001, "messages.parquet"))
    assert rows(got) == rows(ingest.accepted_messages(ingest.classify_messages(all_msgs)))
    assert got.count() + read_batches(spark, quarantine).count() == all_msgs.count()
    parts = {os.path.basename(p) for p in os.listdir(table) if p.startswith("event_date=")}
    assert parts, "readings table is partitioned by event date"


def test_rerun_of_a_batch_replaces_its_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    out = str(tmp_path / "t")
    write_batch(df, out, 0)
    write_batch(df, out, 1)
    write_batch(df, out, 1)
    assert read_batches(spark, out).count() == 4


def _msg(sec, tag, v, agent="agent-1", arrival=None):
    t = dt.datetime(2025, 3, 3, 6, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=sec)
    body = {"__time": t.strftime("%Y-%m-%dT%H:%M:%SZ"), "id": tag, "v": v, "agent": agent}
    return body, (arrival or t)


def write_topic_file(path, messages, start_offset=0):
    # Made-up reading messages for the test.
    bodies = [json.dumps(b).encode() for b, _ in messages]
    table = pa.table(
        {
            "key": pa.array([None] * len(bodies), pa.binary()),
            "value": pa.array(bodies, pa.binary()),
            "topic": ["fan_readings_raw"] * len(bodies),
            "partition": pa.array([0] * len(bodies), pa.int32()),
            "offset": pa.array(range(start_offset, start_offset + len(bodies)), pa.int64()),
            "timestamp": pa.array([a for _, a in messages], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, path)


def test_messages_of_one_file_are_parsed_by_several_tasks(spark, sf0001, monkeypatch):
    start = q.start_microbatch_alerts

    def by_task(readings, *args, **kwargs):
        return start(readings.withColumn("id", F.spark_partition_id().cast("string")), *args, **kwargs)

    monkeypatch.setattr(q, "start_microbatch_alerts", by_task)
    assert streams.microbatch_alert_stream_job(spark, sf0001).select("id").distinct().count() > 1


def test_jump_split_over_two_batches(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    write_topic_file(os.path.join(topic, "a.parquet"), [_msg(1, "Fan1RPM", 100.0)])
    write_topic_file(os.path.join(topic, "b.parquet"), [_msg(8, "Fan1RPM", 130.0)], 1)
    write_topic_file(os.path.join(topic, "c.parquet"), [], 2)
    micro = str(tmp_path / "micro")
    q.run_to_end(
        q.start_microbatch_alerts(accepted_stream(spark, topic), micro, str(tmp_path / "cp1"), trigger={"availableNow": True})
    )
    micro_schema = "__time timestamp, id string, agent string, minv double, maxv double, batch_id int"
    assert spark.read.schema(micro_schema).parquet(micro).count() == 0
    log = str(tmp_path / "log")
    detect_all(spark, topic, log, str(tmp_path / "cp2"))
    out = q.read_alert_table(spark, log).collect()
    assert [(r["minv"], r["maxv"]) for r in out] == [(100.0, 130.0)]


def test_late_row_updates_its_window_and_is_not_dropped(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    write_topic_file(os.path.join(topic, "a.parquet"), [_msg(1, "Fan2RPM", 100.0), _msg(3600, "Fan2RPM", 50.0)])
    write_topic_file(os.path.join(topic, "b.parquet"), [_msg(2, "Fan2RPM", 125.0)], 2)
    log = str(tmp_path / "log")
    detect_all(spark, topic, log, str(tmp_path / "cp"))
    out = q.read_alert_table(spark, log).collect()
    assert [(r["minv"], r["maxv"]) for r in out] == [(100.0, 125.0)]
    dedup = str(tmp_path / "dedup")
    write_topic_file(os.path.join(topic, "c.parquet"), [_msg(2, "Fan2RPM", 125.0)], 3)
    q.run_to_end(q.start_distinct_readings(accepted_stream(spark, topic), dedup, str(tmp_path / "cp-d")))
    assert read_batches(spark, dedup).count() == 3


def test_alert_messages_bind_by_name(spark, tmp_path):
    # Made-up alert messages: fields in another order, a null agent, and two that are no alert objects.
    topic = str(tmp_path / "alerts")
    os.makedirs(topic)
    texts = [
        '{"__time": "2025-03-03T06:00:09Z", "id": "Fan1RPM", "agent": null, "minv": 1.5, "maxv": 20.0}',
        '{"maxv": 30.0, "agent": "agent-2", "minv": 2.0, "id": "Fan2RPM", "__time": "2025-03-03T06:00:31Z"}',
        "not json",
        '{"__time": "2025-03-03T06:00:09Z", "id": "Fan1RPM", "agent": null, "minv": 1.5, "maxv": 99.0} junk',
    ]
    pq.write_table(pa.table({"key": ["0"] * 4, "value": texts}), os.path.join(topic, "part-0.parquet"))
    stream = spark.readStream.schema("key string, value string").parquet(topic)
    table = str(tmp_path / "alert-table")
    for _ in range(2):
        q.run_to_end(q.start_alert_ingest(stream, table, str(tmp_path / "aq"), str(tmp_path / "cp")))
    got = sorted((r["id"], r["agent"], r["minv"], r["maxv"]) for r in q.read_alert_messages_table(spark, table).collect())
    assert got == [("Fan1RPM", None, 1.5, 20.0), ("Fan2RPM", "agent-2", 2.0, 30.0)]
    assert read_batches(spark, str(tmp_path / "aq")).count() == 2


def test_notifications_have_one_stable_id_per_alert(spark):
    start, last = (dt.datetime(2025, 3, 3, 6, 0, s, tzinfo=UTC) for s in (0, 9))
    alerts = spark.createDataFrame(
        [(start, last, "F", "a", 1.0, 20.0), (start, last, "F", None, 1.0, 20.0)],
        "window_start timestamp, __time timestamp, id string, agent string, minv double, maxv double",
    )
    box, again = (q.outbox_rows(alerts).collect() for _ in range(2))
    assert len({r["message_id"] for r in box}) == 2 and sorted(box) == sorted(again)
    assert all("F" in r["body"] and "20.0" in r["body"] for r in box)


def test_archive_table_reads_back_partitions(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    write_topic_file(os.path.join(topic, "a.parquet"), [_msg(1, "Fan1RPM", 100.0), _msg(2, "Fan1RPM", "12")])
    archive = str(tmp_path / "archive")
    q.run_to_end(q.start_archive(stream_table(spark, topic, MESSAGE), archive, str(tmp_path / "cp")))
    back = q.register_archive_table(spark, "archive_check", archive).orderBy("__time").collect()
    direct = q.read_archive(spark, archive).orderBy("__time").collect()
    assert [tuple(r) for r in direct] == [tuple(r) for r in back]
    assert [(r["__time"], r["v"]) for r in back] == [("2025-03-03T06:00:01Z", 100.0), ("2025-03-03T06:00:02Z", None)]
    assert back[0]["event_date"] == dt.date(2025, 3, 3)


def test_snapshot_files_stream_into_readings(spark, tmp_path):
    # Made-up gateway snapshot files arriving in two steps.
    from fanlens.sources.files import stream_snapshots

    folder = tmp_path / "fans"
    folder.mkdir()

    def snap(name, t, values):
        items = [{"id": f"Fan.Fans.Fan1{m}", "s": True, "r": "", "v": v, "t": t} for m, v in values]
        (folder / name).write_text(json.dumps({"readResults": items}))

    snap("4700000000000001", 1740990282361, [("RPM", 2100.0), ("XAccel", 150.0)])
    snap("notes.txt", 0, [])
    table, cp = str(tmp_path / "readings"), str(tmp_path / "cp")
    q.run_to_end(q.start_snapshot_ingest(stream_snapshots(spark, str(folder), "47*"), table, cp))
    snap("4700000000000002", 1740990283361, [("RPM", 2101.0)])
    for _ in range(2):
        q.run_to_end(q.start_snapshot_ingest(stream_snapshots(spark, str(folder), "47*"), table, cp))
    got = sorted((r["file_name"], r["pos"], r["id"], r["v"]) for r in read_batches(spark, table).collect())
    assert got == [
        ("4700000000000001", 0, "Fan1RPM", 2100.0),
        ("4700000000000001", 1, "Fan1XAccel", 150.0),
        ("4700000000000002", 0, "Fan1RPM", 2101.0),
    ]


def test_log_files_stream_into_readings_and_quarantine(spark, tmp_path):
    # Made-up edge log files, rolled: the second arrives after the first run.
    from fanlens.sources.files import stream_log_lines

    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "fandata-000.log").write_text('{ "id": "Fan7RPM", "v": 2161.38 }\n{ "id": "Fan7RPM", "v": NaN }\n')
    out = {k: str(tmp_path / k) for k in ("readings", "topic", "quarantine", "cp")}
    def run():
        lines = stream_log_lines(spark, str(logs), "*.log")
        q.run_to_end(q.start_edge_ingest(lines, out["readings"], out["topic"], out["quarantine"], out["cp"], "agent-2"))

    run()
    (logs / "fandata-001.log").write_text('{ "id": "Fan7RPM", "v": 2162.0 }\r\n\n')
    run()
    run()
    good = sorted((r["log_file"], r["line_no"], r["v"], r["agent"]) for r in read_batches(spark, out["readings"]).collect())
    assert good == [("fandata-000.log", 1, 2161.38, "agent-2"), ("fandata-001.log", 1, 2162.0, "agent-2")]
    bad = sorted((r["log_file"], r["line_no"], r["reason"]) for r in read_batches(spark, out["quarantine"]).collect())
    assert bad == [("fandata-000.log", 2, "v"), ("fandata-001.log", 2, "json")]
    topic = [json.loads(r["value"]) for r in read_batches(spark, out["topic"]).collect()]
    assert sorted(m["v"] for m in topic) == [2161.38, 2162.0] and all(m["agent"] == "agent-2" for m in topic)


def test_streams_without_output_read_back_empty(spark, tmp_path):
    topic, run = str(tmp_path / "topic"), str(tmp_path / "run")
    os.makedirs(topic)
    write_topic_file(os.path.join(topic, "a.parquet"), [_msg(1, "Fan1RPM", 100.0)])
    run_monitor(stream_table(spark, topic, MESSAGE), run)
    alerts = q.read_alert_table(spark, f"{run}/detector")
    assert alerts.count() == 0 and alerts.columns == ["window_start", "__time", "id", "agent", "minv", "maxv"]
    assert q.read_outbox(spark, f"{run}/outbox").count() == 0
    assert q.read_alert_messages_table(spark, str(tmp_path / "never-written")).count() == 0
    assert [tuple(r) for r in sink_counts(spark, run).collect()] == [("Fan1RPM", "agent-1", 1, 1, 0, 0)]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_stored_tables_stream_from_any_path(spark, tmp_path, scheme):
    """A table may be a folder or one file, named by a local path or a URL."""
    folder = tmp_path / "folder" / "messages.parquet"
    (tmp_path / "single").mkdir()
    folder.mkdir(parents=True)
    for path in (folder / "a.parquet", folder / "b.parquet", tmp_path / "single" / "messages.parquet"):
        write_topic_file(str(path), [_msg(1, "Fan1RPM", 100.0), _msg(2, "Fan1RPM", 130.0)])
    for kind, rows in (("folder", 4), ("single", 2)):
        stream = stored_table_stream(spark, f"{scheme}{tmp_path}/{kind}", "messages", MESSAGE)
        query = stream.writeStream.format("memory").queryName(f"from_{kind}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"from_{kind}").count() == rows


def test_each_version_of_an_alert_is_published_once_while_the_stream_runs(spark, tmp_path):
    """The third file repeats a reading, the fourth widens the window hours later, the last runs after a restart."""
    topic, folder, cp = (str(tmp_path / name) for name in ("topic", "detector", "cp"))
    os.makedirs(topic)
    files = [[(1, 1.0)], [(2, 20.0)], [(2, 20.0)], [(9_000, 5.0), (3, 90.0)], [(4, 0.5), (1, 1.0)]]
    sent = []

    def publish(alerts, batch_id):
        sent.extend((batch_id, r["minv"], r["maxv"]) for r in alerts.collect())

    for n, readings in enumerate(files):
        write_topic_file(os.path.join(topic, f"{n}.parquet"), [_msg(at, "Fan1RPM", v) for at, v in readings], 10 * n)
        os.utime(os.path.join(topic, f"{n}.parquet"), (1_000 + n, 1_000 + n))
        if n in (3, 4):
            detect_all(spark, topic, folder, cp, publish=publish)
    assert sent == [(1, 1.0, 20.0), (3, 1.0, 90.0), (4, 0.5, 90.0)]
    assert [(r["minv"], r["maxv"]) for r in q.read_alert_table(spark, folder).collect()] == [(0.5, 90.0)]


def test_a_batch_that_runs_again_publishes_the_same_alerts(spark, tmp_path):
    """The last batch's commit is lost, as when the driver stops right after publishing."""
    topic, folder, cp, sent = (str(tmp_path / name) for name in ("topic", "detector", "cp", "sent"))
    os.makedirs(topic)
    for n, v in enumerate((1.0, 20.0, 90.0)):
        write_topic_file(os.path.join(topic, f"{n}.parquet"), [_msg(n, "Fan1RPM", v)], n)
        os.utime(os.path.join(topic, f"{n}.parquet"), (1_000 + n, 1_000 + n))
    detect_all(spark, topic, folder, cp, publish=q.topic_publisher(sent))
    messages = rows(read_batches(spark, sent))
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(cp, "commits", name))
    detect_all(spark, topic, folder, cp, publish=q.topic_publisher(sent))
    assert len(messages) == 2 and rows(read_batches(spark, sent)) == messages


def test_sliding_windows_come_from_panes_across_batches_and_hours(spark, tmp_path):
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "detector")
    os.makedirs(topic)
    readings = [_msg(3_590 + 3 * i, f"Fan{1 + i % 2}RPM", 7.0 * i) for i in range(12)]
    for n in range(4):
        write_topic_file(os.path.join(topic, f"{n}.parquet"), readings[n::4], 10 * n)
    detect_all(spark, topic, folder, str(tmp_path / "cp"), size="15 seconds", slide="5 seconds")
    stored = ingest.accepted_messages(ingest.classify_messages(spark.read.schema(MESSAGE).parquet(topic)))
    expected = rows(detect.sliding_alerts(stored))
    assert len(expected) > 5 and rows(q.read_alert_table(spark, folder)) == expected


def test_a_resumed_monitor_equals_one_full_run(spark, sf0001, tmp_path):
    """Half the topic, a stop, the rest, and a run without new messages."""
    source = os.path.join(sf0001, "messages.parquet")
    staged = split_messages(source, str(tmp_path / "staged"), 2)
    topic, run, whole = (str(tmp_path / name) for name in ("topic", "run", "whole"))
    for names in (staged[:1], staged[1:], []):
        move_in(names, topic)
        run_monitor(stream_table(spark, topic, MESSAGE), run)
    run_monitor(stream_table(spark, topic, MESSAGE), whole)
    expected = rows(sink_counts(spark, whole))
    assert expected and rows(sink_counts(spark, run)) == expected
    for folder in (run, whole):
        alerts = rows(q.read_alert_table(spark, f"{folder}/detector").select("__time", "id", "minv", "maxv", "agent"))
        assert alerts == rows(q.read_alert_messages_table(spark, f"{folder}/alert-table"))
        assert alerts == rows(q.read_outbox(spark, f"{folder}/outbox").select("__time", "id", "minv", "maxv", "agent"))
    rejected = [read_batches(spark, f"{folder}/quarantine").count() for folder in (run, whole)]
    assert rejected[0] == rejected[1]
    assert rows(q.read_archive(spark, f"{run}/archive")) == rows(q.read_archive(spark, f"{whole}/archive"))


def write_odd_topic_file(path):
    """Made-up messages for the test: good ones, one of them twice, and one for each way to fail."""
    good = {"__time": "2025-03-03T06:00:01Z", "id": "Fan1RPM", "v": -0.0, "agent": ""}
    changes = [{}, {}, {"__time": "0000-02-29T23:59:59Z"}, {"__time": "2025-03-03 06:00"}, {"__time": 5}, {"id": ""}]
    changes += [{"id": None}, {"v": "12"}, {"v": float("nan")}, {"v": float("inf")}, {"agent": None}, {"agent": 7}]
    bodies = [json.dumps(good | change).encode() for change in changes]
    bodies += [b"{}", b"[1]", b"not json", b"", None, bodies[0] + b" junk", bodies[0].replace(b"Fan1", b"Fan\xff"), b'{"v": 1e999}']
    n = len(bodies)
    table = pa.table(
        {
            "key": pa.array([None] * n, pa.binary()),
            "value": pa.array(bodies, pa.binary()),
            "topic": ["fan_readings_raw"] * n,
            "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array(range(n), pa.int64()),
            "timestamp": pa.array([dt.datetime(2025, 3, 3, 6, tzinfo=UTC)] * n, pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, path)


def test_monitor_parses_accepted_messages_once_and_archives_all(spark, tmp_path, monkeypatch):
    """The archive equals that of the raw topic, also after the ingest runs its last batch again."""
    topic, run, alone = (str(tmp_path / name) for name in ("topic", "run", "alone"))
    os.makedirs(topic)
    write_odd_topic_file(os.path.join(topic, "a.parquet"))

    def archived(folder):
        return rows(q.read_archive(spark, folder).withColumn("event_date", F.col("event_date").cast("string")))

    q.run_to_end(q.start_archive(stream_table(spark, topic, MESSAGE), alone, str(tmp_path / "cp")))
    expected = archived(alone)
    parsed, parse = [], ingest.message_fields
    monkeypatch.setattr(ingest, "message_fields", lambda messages: parsed.append(messages.columns) or parse(messages))
    run_monitor(stream_table(spark, topic, MESSAGE), run)
    assert sorted("reason" in columns for columns in parsed) == [False, True]
    assert len(expected) == 14 and archived(f"{run}/archive") == expected
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(run, "cp-readings", "commits", name))
    run_monitor(stream_table(spark, topic, MESSAGE), run)
    assert archived(f"{run}/archive") == expected


def test_archive_upkeep(spark, tmp_path):
    """Many small files become few, and a readings table gets back exactly the archive's dates."""
    topic, archive, table = (str(tmp_path / name) for name in ("topic", "archive", "readings"))
    os.makedirs(topic)
    for n in range(6):
        write_topic_file(os.path.join(topic, f"{n}.parquet"), [_msg(n, "Fan1RPM", 1.0 * n), _msg(86_400 + n, "Fan2RPM", "x")], 10 * n)
    q.run_to_end(q.start_archive(stream_table(spark, topic, MESSAGE, max_files=1), archive, str(tmp_path / "cp")))
    before = q.read_archive(spark, archive)
    after = compact_archive(before, str(tmp_path / "compact"))
    assert rows(after) == rows(before) and len(before.inputFiles()) == 12 and len(after.inputFiles()) == 2
    old = [(dt.datetime(2025, 3, day, 6, tzinfo=UTC), "wrong", 1.0, "a", dt.date(2025, 3, day)) for day in (2, 3, 4)]
    columns = "__time timestamp, id string, v double, agent string, event_date date"
    spark.createDataFrame(old, columns).write.partitionBy("event_date").parquet(table)
    for _ in range(2):
        rebuilt = rebuild_readings(before, table)
        assert sorted((r["id"], r["v"]) for r in rebuilt.collect()) == [("Fan1RPM", 1.0 * n) for n in range(6)]
    assert spark.read.parquet(table).where("id = 'wrong'").select("event_date").collect() == [(dt.date(2025, 3, 2),)]


def test_alert_log_reads_by_window_date(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    write_topic_file(
        os.path.join(topic, "a.parquet"),
        [_msg(1, "Fan1RPM", 100.0), _msg(2, "Fan1RPM", 120.0), _msg(86_400, "Fan1RPM", 1.0), _msg(86_401, "Fan1RPM", 50.0)],
    )
    log = str(tmp_path / "log")
    detect_all(spark, topic, log, str(tmp_path / "cp"))
    assert q.read_alert_table(spark, log).count() == 2
    assert q.read_alert_table(spark, log, since="2025-03-04").count() == 1
    assert q.read_alert_table(spark, log, until="2025-03-03").first()["maxv"] == 120.0
    assert sorted(p for p in os.listdir(f"{log}/alerts") if p.startswith("window_date=")) == [
        "window_date=2025-03-03",
        "window_date=2025-03-04",
    ]
