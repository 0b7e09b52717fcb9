"""File sources and sinks: snapshot files, log files, CSV upload, exports and
saved tables, on small files each test writes."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.operators import ingest
from fanlens.sources import files

UTC = dt.timezone.utc


def test_read_snapshots_by_pattern(spark, tmp_path):
    # Made-up gateway snapshot files; one does not match the name pattern.
    folder = tmp_path / "fans"
    folder.mkdir()
    snap = {"readResults": [{"id": "Fan.Fans.Fan1RPM", "s": True, "r": "", "v": 2150.5, "t": 1704067200250}]}
    (folder / "4904775958391120").write_text(json.dumps(snap))
    (folder / "4904775958391121").write_text(json.dumps({"readResults": []}))
    (folder / "notes.txt").write_text("not a snapshot")
    df = files.read_snapshots(spark, str(folder), "49*")
    assert sorted(r["file_name"] for r in df.collect()) == ["4904775958391120", "4904775958391121"]
    flat = ingest.flatten_snapshots(df, "agent-1").collect()
    assert [(r["file_name"], r["id"], r["v"]) for r in flat] == [("4904775958391120", "Fan1RPM", 2150.5)]


def test_read_log_lines_numbers_lines(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "fandata-0.log").write_text('{ "id": "Fan1RPM", "v": 1 }\n\n{ "id": "Fan1RPM", "v": 2 }\r\n')
    lines = files.read_log_lines(spark, str(folder)).orderBy("line_no").collect()
    assert [(r["log_file"], r["line_no"]) for r in lines] == [("fandata-0.log", 1), ("fandata-0.log", 2), ("fandata-0.log", 3)]
    good, rejects = ingest.edge_readings(files.read_log_lines(spark, str(folder)), "agent-2")
    assert sorted(r["v"] for r in good.collect()) == [1.0, 2.0]
    assert [r["line_no"] for r in rejects.collect()] == [2]


def test_csv_upload_keeps_values_and_appends(spark, tmp_path):
    # Made-up query log rows with commas, quotes, line breaks and spaces.
    path = tmp_path / "upload"
    path.mkdir()
    (path / "part-0.csv").write_text(
        'id,client_id,sql,start_time\n'
        '1,a, leading space,2025-03-01 10:00:00.123456\n'
        '\n'
        '2,"b,c","SELECT ""x""\nFROM t",2025-03-01 10:00:01.000000\n'
        '3,,,\n'
    )
    schema = "id BIGINT, client_id STRING, sql STRING, start_time TIMESTAMP"
    table = files.csv_to_table(spark, str(path), "upload_check", str(tmp_path / "t"), schema=schema)
    got = sorted((r["id"], r["client_id"], r["sql"], r["start_time"]) for r in table.collect())
    assert got[0][:3] == (1, "a", " leading space")
    assert got[0][3].replace(tzinfo=None) == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert got[1][:3] == (2, "b,c", 'SELECT "x"\nFROM t')
    assert got[2] == (3, None, None, None)
    again = files.csv_to_table(spark, str(path), "upload_check", str(tmp_path / "t"), schema=schema)
    assert again.count() == 6


def test_csv_upload_renames_repeated_headers(spark, tmp_path):
    path = tmp_path / "dups"
    path.mkdir()
    (path / "a.csv").write_text("a,a,b\n1,2,3\n")
    table = files.csv_to_table(spark, str(path), "dup_headers", str(tmp_path / "d"))
    assert len(set(table.columns)) == 3


def test_export_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(" spaced ", 1, 0.1 + 0.2), (None, 2, None), ("q\"uote,comma", 3, -1e-300)],
        "id string, count bigint, x double",
    )
    out = str(tmp_path / "csv")
    files.export_csv(df, out)
    header = [open(os.path.join(out, f)).readline().strip() for f in os.listdir(out) if f.endswith(".csv")]
    assert set(header) == {"id,count,x"}
    back = files.read_csv_export(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_export_json_epoch_millis(spark, tmp_path):
    df = spark.createDataFrame(
        [("Fan1RPM", dt.datetime(2025, 3, 3, 11, 0, 5, tzinfo=UTC), 1.5, None)],
        "id string, bucket timestamp, max__v double, min__v double",
    )
    out = str(tmp_path / "json")
    files.export_json(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    obj = json.loads(text.strip())
    assert obj["bucket"] == 1740999605000 and obj["min__v"] is None
    iso = str(tmp_path / "iso")
    files.export_json(df, iso, "iso")
    text = "".join(open(os.path.join(iso, f)).read() for f in os.listdir(iso) if f.endswith(".json"))
    assert json.loads(text)["bucket"].startswith("2025-03-03T11:00:05")


def test_saved_table_forces_types_and_refuses_existing(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "n int, s string")
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType())])
    saved = files.create_table_as(df, "saved_check", str(tmp_path / "s"), schema)
    assert saved.dtypes == [("s", "string"), ("n", "bigint")]
    with pytest.raises(ValueError):
        files.create_table_as(df.withColumn("n", F.lit(2)), "saved_check", str(tmp_path / "s2"), schema)
    assert [tuple(r) for r in spark.table("saved_check").collect()] == [("x", 1)]
