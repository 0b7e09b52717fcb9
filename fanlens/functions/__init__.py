"""Column expressions and small helpers used throughout the operators."""

from fanlens.functions.columns import (
    WIRE_TIME_FORMAT,
    duration_micros,
    duration_text,
    epoch_millis,
    finite,
    parse_wire_time,
    seconds_between,
    time_bucket,
    timestamp_micros_of,
    ts_literal,
    wire_time,
)
from fanlens.functions.ids import dense_ids

__all__ = [
    "WIRE_TIME_FORMAT",
    "dense_ids",
    "duration_micros",
    "duration_text",
    "epoch_millis",
    "finite",
    "parse_wire_time",
    "seconds_between",
    "time_bucket",
    "timestamp_micros_of",
    "ts_literal",
    "wire_time",
]
