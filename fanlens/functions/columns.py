"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of reading and alert times: whole seconds, UTC, literal Z.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}
CALENDAR_GRAINS = ("month", "quarter", "year")


def col_of(c: str | Column) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, with NaN read as null (metrics never count NaN)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def duration_micros(value: int | float | str | dt.timedelta) -> int:
    """Microseconds of a duration given as seconds, a timedelta or '5 seconds'."""
    if isinstance(value, dt.timedelta):
        return int(round(value.total_seconds() * 1_000_000))
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", str(value).lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"not a fixed duration: {value!r}")
    return int(round(float(m.group(1)) * _UNITS[m.group(2)]))


def duration_text(value: int | float | str | dt.timedelta) -> str:
    """A duration as Spark's interval text, for ``window`` and watermarks."""
    return f"{duration_micros(value)} microseconds"


def timestamp_micros_of(value: str | dt.datetime | int) -> int:
    """Microseconds since the epoch of a UTC time given as text or datetime."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: str | dt.datetime | int) -> Column:
    """A timestamp literal that means the same instant in any session zone."""
    return F.timestamp_micros(F.lit(timestamp_micros_of(value)))


def time_bucket(
    ts: str | Column,
    grain: int | float | str | dt.timedelta,
    origin: str | dt.datetime | int | None = None,
) -> Column:
    """Start of the bucket holding ``ts``.

    Fixed grains give buckets ``[origin + k * grain, origin + (k + 1) * grain)``
    for every integer k, the origin defaulting to the Unix epoch, so times
    before the origin fall in earlier buckets. Calendar grains (month, quarter,
    year) follow the UTC calendar.
    """
    ts = col_of(ts)
    if isinstance(grain, str) and grain.strip().lower() in CALENDAR_GRAINS:
        return F.date_trunc(grain.strip().lower(), ts)
    step = duration_micros(grain)
    start = timestamp_micros_of(origin) if origin is not None else 0
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(start), F.lit(step)))


def wire_time(ts: str | Column) -> Column:
    """Timestamp as wire text ``yyyy-MM-ddTHH:mm:ssZ`` (session zone UTC)."""
    return F.date_format(col_of(ts), WIRE_TIME_FORMAT)


def parse_wire_time(text: str | Column) -> Column:
    """Wire text to timestamp; null unless the text has exactly the wire form."""
    text = col_of(text)
    return F.when(
        text.rlike(WIRE_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)),
    )


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond exact."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def epoch_millis(ts: str | Column) -> Column:
    """Unix milliseconds of a timestamp."""
    return F.unix_millis(col_of(ts))


def is_json_number(type_name: Column) -> Column:
    """True when a ``schema_of_variant`` name denotes a JSON number."""
    return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | type_name.startswith(
        "DECIMAL"
    )


def variant_type(v: Column) -> Column:
    """JSON type of a parsed field: STRING, BIGINT, DECIMAL(p,s), VOID for null, ..."""
    return F.schema_of_variant(v)

