"""Fixed schemas of the telemetry records.

Schemas are explicit everywhere: inference would give an empty micro-batch no
columns and turn ``v`` into text as soon as one sender quotes a number.
"""

from pyspark.sql import types as T

READING = T.StructType(
    [
        T.StructField("__time", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("agent", T.StringType()),
    ]
)

ALERT = T.StructType(
    [
        T.StructField("__time", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("minv", T.DoubleType()),
        T.StructField("maxv", T.DoubleType()),
        T.StructField("agent", T.StringType()),
    ]
)

WINDOW_ALERT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("__time", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("minv", T.DoubleType()),
        T.StructField("maxv", T.DoubleType()),
    ]
)

SNAPSHOT_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("s", T.BooleanType()),
        T.StructField("r", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("t", T.LongType()),
    ]
)

SNAPSHOT = T.StructType([T.StructField("readResults", T.ArrayType(SNAPSHOT_ELEMENT))])

MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

EDGE_LINE = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DATASET_COLUMN = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("datasource_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("groupby", T.BooleanType()),
        T.StructField("filterable", T.BooleanType()),
        T.StructField("is_dttm", T.BooleanType()),
        T.StructField("verbose_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("changed_on", T.TimestampType()),
    ]
)

# Tables written by the streaming sinks, batch folder column included, so that
# a table with no rows yet reads back as empty with the right columns.
READINGS_TABLE_DDL = (
    "topic STRING, partition INT, offset BIGINT, __time TIMESTAMP, id STRING, v DOUBLE, agent STRING, "
    "event_date DATE, batch_id INT"
)
QUARANTINE_DDL = "topic STRING, partition INT, offset BIGINT, reason STRING, value STRING, batch_id INT"
ALERT_LOG_DDL = (
    "window_start TIMESTAMP, __time TIMESTAMP, id STRING, agent STRING, minv DOUBLE, maxv DOUBLE, "
    "window_date DATE, batch_id INT"
)
PANES_DDL = (
    "pane_start TIMESTAMP, __time TIMESTAMP, id STRING, agent STRING, minv DOUBLE, maxv DOUBLE, hour INT, batch_id INT"
)
OUTBOX_DDL = (
    "message_id STRING, window_start TIMESTAMP, id STRING, agent STRING, __time TIMESTAMP, minv DOUBLE, maxv DOUBLE, "
    "recipient STRING, subject STRING, body STRING, window_date DATE, batch_id INT"
)
ENVELOPE_LOG_DDL = "id STRING, bucket TIMESTAMP, max__v DOUBLE, min__v DOUBLE, batch_id INT"
DISTINCT_READINGS_DDL = "__time TIMESTAMP, id STRING, v DOUBLE, agent STRING, hour INT, batch_id INT"
EDGE_READINGS_DDL = (
    "log_file STRING, line_no BIGINT, __time TIMESTAMP, id STRING, v DOUBLE, agent STRING, batch_id INT"
)
ALERT_TABLE_DDL = (
    "__time TIMESTAMP, id STRING, minv DOUBLE, maxv DOUBLE, agent STRING, event_date DATE, batch_id INT"
)
MICROBATCH_ALERTS_DDL = "__time TIMESTAMP, id STRING, agent STRING, minv DOUBLE, maxv DOUBLE, batch_id INT"
