"""fanlens: fan telemetry monitoring and BI usage analytics on Apache Spark.

The library turns gateway snapshots, edge log lines and raw topic messages into
typed readings, detects abnormal swings per tag and agent over tumbling and
sliding event-time windows, stores readings and alerts in partitioned columnar
tables, prepares alert notifications, and answers the time-series, usage and
ad-hoc SQL questions of the charts that watch the fans.

Every operator is a function from DataFrame to DataFrame built on Spark's own
expressions, so the same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
