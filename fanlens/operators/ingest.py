"""Ingest transforms: gateway snapshots, edge log lines and topic messages.

These are narrow (per-row) operators: they fuse into one stage with the scan
and never shuffle, so they run the same on a batch table and on a stream.
JSON is parsed once per row by Spark's own parser into VARIANT fields, which
keeps each field's JSON type: a quoted number stays text and is rejected, and
a bare ``NaN`` token parses (as Spark's parser allows it) and is then rejected
as not finite.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import (
    finite,
    is_json_number,
    parse_wire_time,
    variant_type,
    wire_time,
)

# Prefix the gateway puts before every tag name in its snapshots.
SNAPSHOT_TAG_PREFIX = "Fan.Fans."

def settled(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before any later filter.

    The row goes through a one-element ``explode`` (a Generate node), so a
    filter on a derived column such as a reject reason stays above it instead
    of being pushed down with copies of the expressions it is made of.
    """
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("_row")).select("_row.*")


def with_parsed(df: DataFrame, parsed: Column, name: str = "_p") -> DataFrame:
    """Add a parsed column that is computed once per row.

    The parse sits in a one-element ``explode`` (a Generate node): filters on
    fields derived from it cannot be pushed below it, so the optimizer never
    copies the JSON parse into each of the filter's references.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def with_object(df: DataFrame, text: Column, fields: Sequence[str]) -> DataFrame:
    """Add ``_p``: the fields of the JSON object that ``text`` is, as VARIANT; null for any other text.

    JSON readers stop after the first value, so the text is read inside an
    array whose last element holds the text's digest. Whatever follows an
    object in the text breaks the array or adds elements, and no text contains
    its own digest. The one parse gives both the fields and this proof.
    """
    digest = F.md5(text)
    listed = F.concat(F.lit("["), text, F.lit(',{"_end":"'), digest, F.lit('"}]'))
    columns = ", ".join(f"`{field}`: VARIANT" for field in fields)
    values = F.from_json(listed, f"ARRAY<STRUCT<{columns}, _end: STRING>>", {"allowSingleQuotes": "false"})
    single = (F.size("_values") == 2) & (F.get("_values", F.lit(1))["_end"] == digest)
    return with_parsed(df, values, "_values").select(
        *df.columns, F.when(single, F.get("_values", F.lit(0))).alias("_p")
    )


# ---------------------------------------------------------------- snapshots


def strip_tag_prefix(tag: str | Column, prefix: str = SNAPSHOT_TAG_PREFIX) -> Column:
    """Remove one leading literal ``prefix`` (``Fan.Fans.Fan1RPM`` -> ``Fan1RPM``);
    any other prefix, case or spacing is kept."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    return F.regexp_replace(tag, "^\\Q" + prefix + "\\E", "")


def flatten_all_positions(snapshots: DataFrame) -> DataFrame:
    """One row per element of ``readResults`` at any position, stored values
    unchanged; a null or empty array gives no row."""
    exploded = snapshots.select("file_name", F.posexplode("readResults").alias("pos", "_e"))
    return exploded.select("file_name", "pos", "_e.id", "_e.s", "_e.r", "_e.v", "_e.t")


def flatten_snapshots(
    snapshots: DataFrame,
    agent: str | Column = "agent-1",
    first: int | None = 6,
    prefix: str = SNAPSHOT_TAG_PREFIX,
) -> DataFrame:
    """Gateway snapshots to typed readings.

    One row per element at positions ``0 .. first - 1`` (all with ``first=None``);
    the tag loses its gateway prefix, ``__time`` is the element's own device
    time cut to the second, and ``agent`` names the collecting agent.
    """
    arr = F.col("readResults") if first is None else F.slice("readResults", 1, first)
    exploded = snapshots.select("file_name", F.posexplode(arr).alias("pos", "_e"))
    return exploded.select(
        "file_name",
        "pos",
        F.date_trunc("second", F.timestamp_millis(F.col("_e.t"))).alias("__time"),
        strip_tag_prefix(F.col("_e.id"), prefix).alias("id"),
        F.col("_e.v").alias("v"),
        (agent if isinstance(agent, Column) else F.lit(agent)).alias("agent"),
    )


# ---------------------------------------------------------------- edge lines


def _field_text(parsed: Column, field: str, raw: Column) -> Column:
    """Text of a top-level JSON field: a string's content, a number's text as
    written (taken from the raw line, checked against the parsed value), other
    values as JSON text; '' for JSON null or a missing field."""
    value = parsed[field]
    kind = variant_type(value)
    as_string = F.variant_get(value, "$", "string")
    number_re = r"(?:^|[{,])\s*\"" + field + r"\"\s*:\s*(-?[0-9][0-9.eE+\-]*)"
    # A nested object may hold the same field, so the text must have the value too.
    found = F.regexp_extract_all(raw, F.lit(number_re), F.lit(1))
    written = F.filter(found, lambda text: text.try_cast("double") == value.cast("string").try_cast("double"))
    number_text = F.coalesce(F.get(written, F.size(written) - 1), value.cast("string"))
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(""))
        .when(kind == "STRING", as_string)
        .when(is_json_number(kind), number_text)
        .otherwise(value.cast("string"))
    )


def extract_json_fields(lines: DataFrame, fields: Sequence[str] = ("id", "v"), column: str = "line") -> DataFrame:
    """Each line's top-level ``id`` and ``v`` as text, never failing: a line
    that is not a JSON object, a missing field or JSON null gives ''."""
    keep = [c for c in lines.columns if c != column]
    with_p = with_object(lines.select(*keep, F.col(column).alias("_raw")), F.col("_raw"), fields)
    return settled(with_p.select(*keep, *[_field_text(F.col("_p"), f, F.col("_raw")).alias(f) for f in fields]))


def _finite_number(value: Column) -> tuple[Column, Column]:
    """(is a finite JSON number, its double) for a parsed VARIANT field."""
    as_double = value.cast("string").try_cast("double")
    ok = (
        value.isNotNull()
        & is_json_number(variant_type(value))
        & ~F.isnan(as_double)
        & (F.abs(as_double) != F.lit(float("inf")))
    )
    return ok, as_double


def classify_edge_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse edge log lines and name the first reason each one fails.

    Trailing white space (carriage returns included) is removed first. A good
    line is one JSON object whose ``id`` is a non-empty string and whose ``v``
    is a finite JSON number. Adds ``id``, ``v`` and ``reason`` (null when good).
    """
    text = F.regexp_replace(F.col(column), r"\s+$", "")
    with_p = with_object(lines, text, ("id", "v"))
    p = F.col("_p")
    id_ok = (variant_type(p["id"]) == "STRING") & (F.variant_get(p["id"], "$", "string") != "")
    v_ok, v_double = _finite_number(p["v"])
    reason = (
        F.when(p.isNull(), F.lit("json"))
        .when(~id_ok | id_ok.isNull(), F.lit("id"))
        .when(~v_ok | v_ok.isNull(), F.lit("v"))
    )
    return settled(
        with_p.select(
            *lines.columns,
            F.variant_get(p["id"], "$", "string").alias("id"),
            v_double.alias("v"),
            reason.alias("reason"),
        )
    )


def edge_readings(
    lines: DataFrame,
    agent: str | Column = "agent-1",
    clock: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Good edge lines as readings, and the rejected lines with their reason.

    ``__time`` is ``clock`` cut to the second (default: the current time of the
    batch). Readings keep ``log_file`` and ``line_no``.
    """
    classified = classify_edge_lines(lines)
    good = classified.where(F.col("reason").isNull())
    stamped = stamp_time(good, clock)
    readings = stamped.select(
        "log_file",
        "line_no",
        "__time",
        "id",
        "v",
        (agent if isinstance(agent, Column) else F.lit(agent)).alias("agent"),
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason")
    return readings, rejects


def stamp_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add the arrival time ``__time`` cut to whole seconds."""
    return df.withColumn("__time", F.date_trunc("second", clock if clock is not None else F.current_timestamp()))


def tag_agent(df: DataFrame, agent: str) -> DataFrame:
    """Add the collecting agent's name."""
    return df.withColumn("agent", F.lit(agent))


# ---------------------------------------------------------------- messages

# Tests a raw reading message must pass, in the order they are applied; the
# first failure names the reason it is quarantined.
REJECT_REASONS = ("encoding", "json", "time", "id", "v", "agent")


def message_fields(messages: DataFrame) -> DataFrame:
    """Parse each raw reading message once and expose its fields.

    Adds ``text`` (the value as text, invalid bytes replaced), ``_utf8``,
    ``_object`` (one JSON object), ``_time_text`` and ``_id``/``_agent`` (the
    fields when they are JSON strings, else null), ``_ts`` (the time when it
    has the wire form) and ``_v`` (the value when it is a JSON number).
    """
    raw = F.col("value").cast("string")
    with_raw = messages.withColumn("_raw", raw)
    with_p = with_object(with_raw, F.col("_raw"), ("__time", "id", "v", "agent"))
    p = F.col("_p")

    def text_of(field: str) -> Column:
        return F.when(variant_type(p[field]) == "STRING", F.variant_get(p[field], "$", "string"))

    v_number = is_json_number(variant_type(p["v"]))
    return with_p.select(
        *messages.columns,
        F.make_valid_utf8(F.col("_raw")).alias("text"),
        (F.col("_raw").isNull() | F.is_valid_utf8(F.col("_raw"))).alias("_utf8"),
        p.isNotNull().alias("_object"),
        text_of("__time").alias("_time_text"),
        parse_wire_time(text_of("__time")).alias("_ts"),
        text_of("id").alias("_id"),
        text_of("agent").alias("_agent"),
        F.when(v_number, p["v"].cast("string").cast("double")).alias("_v"),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode raw reading messages and name the first test each one fails.

    Tests in order: ``encoding`` (value not UTF-8), ``json`` (not one JSON
    object), ``time`` (``__time`` not a string of form yyyy-MM-ddTHH:mm:ssZ),
    ``id`` (not a non-empty string), ``v`` (not a finite JSON number),
    ``agent`` (not a string). Adds ``text``, the decoded ``__time, id, v,
    agent`` and ``reason`` (null when accepted).
    """
    fields = message_fields(messages)
    v = F.col("_v")
    v_ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    reason = (
        F.when(~F.col("_utf8"), F.lit("encoding"))
        .when(~F.col("_object"), F.lit("json"))
        .when(F.col("_ts").isNull(), F.lit("time"))
        .when(F.col("_id").isNull() | (F.col("_id") == ""), F.lit("id"))
        .when(~v_ok, F.lit("v"))
        .when(F.col("_agent").isNull(), F.lit("agent"))
    )
    return settled(
        fields.select(
            *messages.columns,
            "text",
            F.col("_ts").alias("__time"),
            F.col("_id").alias("id"),
            v.alias("v"),
            F.col("_agent").alias("agent"),
            reason.alias("reason"),
        )
    )


def archive_rows(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw messages as archive rows: every UTF-8 JSON object, time kept as
    text, string fields as sent (null when missing or not a string), ``v`` as a
    double when it is a JSON number other than NaN, and ``event_date`` from a
    wire-form time; ``keep`` columns of the message are carried along."""
    fields = message_fields(messages).where(F.col("_utf8") & F.col("_object") & F.col("value").isNotNull())
    v = F.col("_v")
    return fields.select(
        F.col("_time_text").alias("__time"),
        F.col("_id").alias("id"),
        F.when(~F.isnan(v), v).alias("v"),
        F.col("_agent").alias("agent"),
        F.to_date("_ts").alias("event_date"),
        *keep,
    )


def archive_rows_of_decoded(accepted: DataFrame, rejected: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The archive rows of messages that are already split into accepted and rejected ones.

    An accepted message's time had the wire form, so its text can be written
    again and the message needs no second parse. Of the rejected ones, those
    that hold a JSON object are parsed for the fields that they do have.
    """
    readings = accepted.select(
        wire_time("__time").alias("__time"), "id", "v", "agent", F.to_date("__time").alias("event_date"), *keep
    )
    objects = rejected.where(~F.col("reason").isin("encoding", "json"))
    return readings.unionByName(archive_rows(objects, keep))


def accepted_messages(classified: DataFrame) -> DataFrame:
    """Messages that decode into readings: topic, partition, offset and the reading."""
    return classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "__time", "id", "v", "agent"
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Messages that do not decode, with the first failing test and their text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", F.col("text").alias("value")
    )


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reading messages into accepted readings and quarantined rejects."""
    classified = classify_messages(messages)
    return accepted_messages(classified), rejected_messages(classified)


def encode_readings(df: DataFrame) -> DataFrame:
    """Readings as topic messages: null key, JSON value ``{__time, id, v, agent}``
    with wire time, proper escaping, JSON null for null fields and NaN."""
    body = F.struct(
        wire_time("__time").alias("__time"),
        F.col("id"),
        finite("v").alias("v"),
        F.col("agent"),
    )
    return df.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def encode_alerts(alerts: DataFrame, key: str | Column = "0", keep: Sequence[str] = ()) -> DataFrame:
    """Alerts as topic messages: the key (the constant '0' by default; pass a
    real column such as the tag to spread the topic at scale) and the alert as
    a JSON object ``{__time, id, agent, minv, maxv}``; ``keep`` columns of the
    alert are carried along."""
    body = F.struct(
        wire_time("__time").alias("__time"), F.col("id"), F.col("agent"), F.col("minv"), F.col("maxv")
    )
    return alerts.select(
        *keep,
        (key if isinstance(key, Column) else F.lit(key)).cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def decode_alert_messages(messages: DataFrame) -> DataFrame:
    """Alert messages to typed alerts, binding JSON fields by name whatever
    their order. Adds ``__time, id, minv, maxv, agent`` and ``reason``: 'json'
    when the value is not a JSON object, 'time' without a wire-form time,
    'range' when ``minv`` or ``maxv`` is not a number; ``id`` and ``agent``
    may be null, as alert groups may have null keys."""
    raw = F.col("value").cast("string")
    with_p = with_object(messages, raw, ("__time", "id", "agent", "minv", "maxv"))
    p = F.col("_p")

    def text_of(field: str) -> Column:
        return F.when(variant_type(p[field]) == "STRING", F.variant_get(p[field], "$", "string"))

    def number_of(field: str) -> Column:
        return F.when(is_json_number(variant_type(p[field])), p[field].cast("string").cast("double"))

    ts = parse_wire_time(text_of("__time"))
    reason = (
        F.when(p.isNull(), F.lit("json"))
        .when(ts.isNull(), F.lit("time"))
        .when(number_of("minv").isNull() | number_of("maxv").isNull(), F.lit("range"))
    )
    return settled(
        with_p.select(
            raw.alias("value"),
            ts.alias("__time"),
            text_of("id").alias("id"),
            number_of("minv").alias("minv"),
            number_of("maxv").alias("maxv"),
            text_of("agent").alias("agent"),
            reason.alias("reason"),
        )
    )


def infer_messages(messages: DataFrame) -> DataFrame:
    """Parse message values with a schema inferred from the data (batch only).

    The schema is found by an aggregate (``schema_of_variant_agg``) over the
    parsed values of all rows and then applied to every row.
    """
    text = messages.select(F.col("value").cast("string").alias("_text"))
    ddl = text.select(F.schema_of_variant_agg(F.try_parse_json("_text")).alias("s")).first()["s"]
    if not ddl or not ddl.startswith("OBJECT<"):
        ddl = "OBJECT<>"
    schema = re.sub(r"(^|[:<] ?)OBJECT<", r"\1STRUCT<", ddl)
    parsed = messages.select(*messages.columns, F.from_json(F.col("value").cast("string"), schema).alias("_m"))
    return parsed.select(*[c for c in messages.columns if c not in ("key", "value")], "_m.*")


def drop_expired(
    df: DataFrame,
    max_age_s: float = 60.0,
    arrival: str = "timestamp",
    stamped: str = "__time",
) -> DataFrame:
    """Drop readings that reached the broker more than ``max_age_s`` after they
    were stamped (early arrivals are kept); adds ``lateness_s``."""
    lateness = (F.unix_micros(arrival) - F.unix_micros(stamped)) / F.lit(1_000_000.0)
    return df.withColumn("lateness_s", lateness).where(F.col("lateness_s") <= F.lit(float(max_age_s)))


def union_agents(*feeds: DataFrame) -> DataFrame:
    """Merge agent feeds by column name, keeping every row and duplicate."""
    return reduce(lambda a, b: a.unionByName(b), feeds)
