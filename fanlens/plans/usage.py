"""Usage report jobs over the BI server's metadata and logs.

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame; the SQL constants state in plain SQL what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanlens.operators import merge, usage
from fanlens.session import new_run_dir
from fanlens.sources.tables import read_table

# Activity with the touched object, without query and link-shortener noise.
RECENT_ACTIVITY_SQL = """
SELECT a.id, a.user_id, a.action, a.dttm,
  CASE WHEN d.id IS NOT NULL THEN 'dashboard' WHEN c.id IS NOT NULL THEN 'chart' END AS item_kind,
  CASE WHEN d.id IS NOT NULL THEN d.id WHEN c.id IS NOT NULL THEN c.id END AS item_id,
  CASE WHEN d.id IS NOT NULL THEN d.dashboard_title WHEN c.id IS NOT NULL THEN c.slice_name END AS item_title
FROM activity_log a
LEFT JOIN dashboards d ON a.dashboard_id = d.id
LEFT JOIN charts c ON a.slice_id = c.id
WHERE a.action IS NOT NULL AND a.action NOT IN ('queries', 'shortner', 'sql_json')
"""


def recent_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity events with the dashboard or chart they touched, without query and link noise."""
    return usage.enrich_activity(
        read_table(spark, tables_dir, "activity_log"),
        read_table(spark, tables_dir, "dashboards"),
        read_table(spark, tables_dir, "charts"),
    )


# Starred dashboards and charts with title, star time and creator.
FAVOURITE_OBJECTS_SQL = """
SELECT s.id AS star_id, s.user_id, 'Dashboard' AS kind, s.obj_id, d.dashboard_title AS title, s.dttm,
       d.created_by_fk AS creator_id
FROM stars s JOIN dashboards d ON s.class_name = 'Dashboard' AND s.obj_id = d.id WHERE s.user_id IS NOT NULL
UNION ALL
SELECT s.id, s.user_id, 'slice', s.obj_id, c.slice_name, s.dttm, c.created_by_fk
FROM stars s JOIN charts c ON s.class_name = 'slice' AND s.obj_id = c.id WHERE s.user_id IS NOT NULL
"""


def favourite_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every star on an existing dashboard or chart, with title, star time and creator."""
    return usage.favourites(
        read_table(spark, tables_dir, "stars"),
        read_table(spark, tables_dir, "dashboards"),
        read_table(spark, tables_dir, "charts"),
    )


# Charts each user created, changed or starred, dated by the latest star.
OWNED_OR_FAVOURITE_SQL = """
WITH st AS (
  SELECT user_id, obj_id AS chart_id, max(dttm) AS sd FROM stars
  WHERE class_name = 'slice' AND user_id IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT created_by_fk AS user_id, id AS chart_id FROM charts
  UNION SELECT changed_by_fk, id FROM charts
  UNION SELECT user_id, chart_id FROM st)
SELECT p.user_id, p.chart_id, c.slice_name AS title, c.viz_type, coalesce(st.sd, c.changed_on) AS dttm
FROM p JOIN charts c ON p.chart_id = c.id
LEFT JOIN st ON st.user_id = p.user_id AND st.chart_id = p.chart_id
WHERE p.user_id IS NOT NULL
"""


def owned_or_favourite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the charts they created, last changed or starred, dated by the latest star."""
    return usage.owned_or_favourite(read_table(spark, tables_dir, "charts"), read_table(spark, tables_dir, "stars"))


# Charts and dashboards each granted user may see.
VISIBLE_OBJECTS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM access_grants),
allu AS (SELECT DISTINCT user_id FROM access_grants WHERE perm = 'all_datasource_access'),
vc AS (
  SELECT DISTINCT g.user_id, c.id AS obj_id FROM access_grants g JOIN charts c ON c.perm = g.perm
  UNION SELECT a.user_id, c.id FROM allu a CROSS JOIN charts c),
dc AS (SELECT DISTINCT d.id AS dash_id, x.chart_id FROM dashboards d, unnest(d.chart_ids) AS x(chart_id))
SELECT user_id, 'chart' AS kind, obj_id FROM vc
UNION
SELECT vc.user_id, 'dashboard', dc.dash_id FROM vc JOIN dc ON dc.chart_id = vc.obj_id
UNION
SELECT a.user_id, 'dashboard', d.id FROM allu a CROSS JOIN dashboards d
"""


def visible_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with grants, the charts and dashboards their dataset grants let them read."""
    return usage.visible_objects(
        read_table(spark, tables_dir, "access_grants"),
        read_table(spark, tables_dir, "charts"),
        read_table(spark, tables_dir, "dashboards"),
    )


# Events per UTC day.
ACTIVITY_PER_DAY_SQL = """
SELECT CAST(dttm AS DATE) AS day, epoch(CAST(dttm AS DATE))::BIGINT AS epoch_s, count(*) AS count
FROM activity_log WHERE dttm IS NOT NULL GROUP BY 1
"""


def activity_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity events per UTC day, for the calendar heat map."""
    return usage.activity_per_day(read_table(spark, tables_dir, "activity_log"))


# Query log search: user 1, database 1, successes mentioning Fan in February.
SEARCH_QUERY_LOG_SQL = """
SELECT row_number() OVER (ORDER BY start_time, id)::INTEGER AS rank, id, client_id, user_id, database_id, status,
       start_time, sql
FROM query_log
WHERE user_id = 1 AND database_id = 1 AND status = 'success' AND sql LIKE '%Fan%'
  AND start_time > TIMESTAMPTZ '2025-02-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-03-01 00:00:00+00'
ORDER BY start_time, id LIMIT 1000
"""


def search_query_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query log search: user 1, database 1, successes mentioning Fan in February 2025."""
    return usage.search_log(
        read_table(spark, tables_dir, "query_log"),
        user_id=1,
        database_id=1,
        status="success",
        search_text="Fan",
        start="2025-02-01 00:00:00",
        end="2025-03-01 00:00:00",
        limit=1_000,
    )


# Queries changed at or after 2025-03-24 00:00:00 UTC.
QUERIES_CHANGED_SINCE_SQL = """
SELECT id, client_id, user_id, status, changed_on FROM query_log
WHERE changed_on >= make_timestamp(1742774400000 * 1000)::TIMESTAMPTZ
"""


def queries_changed_since_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries changed at or after 2025-03-24 00:00 UTC (incremental extract)."""
    return usage.changed_since(read_table(spark, tables_dir, "query_log"), 1742774400000, None)


# Charts and dashboards each user created or last changed.
OBJECTS_OWNED_BY_SQL = """
SELECT DISTINCT user_id, kind, obj_id, title, changed_on FROM (
  SELECT created_by_fk AS user_id, 'chart' AS kind, id AS obj_id, slice_name AS title, changed_on FROM charts
  UNION ALL SELECT changed_by_fk, 'chart', id, slice_name, changed_on FROM charts
  UNION ALL SELECT created_by_fk, 'dashboard', id, dashboard_title, changed_on FROM dashboards
  UNION ALL SELECT changed_by_fk, 'dashboard', id, dashboard_title, changed_on FROM dashboards)
WHERE user_id IS NOT NULL
"""


def objects_owned_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the charts and dashboards they created or last changed."""
    return usage.owned_by(read_table(spark, tables_dir, "charts"), read_table(spark, tables_dir, "dashboards"))


# Each user's newest 1,000 events.
LATEST_PER_KEY_SQL = """
SELECT * FROM (
  SELECT id, user_id, action, dttm,
         row_number() OVER (PARTITION BY user_id ORDER BY dttm DESC NULLS LAST, id DESC)::INTEGER AS rn
  FROM activity_log WHERE user_id IS NOT NULL)
WHERE rn <= 1000
"""


def latest_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's newest 1,000 activity events, numbered."""
    log = read_table(spark, tables_dir, "activity_log").select("id", "user_id", "action", "dttm")
    return usage.latest_per_key(log, "user_id", 1_000, ("dttm", "id"))


# Dashboard opens and distinct users per day.
DASHBOARD_USAGE_DAILY_SQL = """
SELECT a.dashboard_id, CAST(a.dttm AS DATE) AS day, count(*) AS views, count(DISTINCT a.user_id) AS users,
       any_value(d.dashboard_title) AS title
FROM activity_log a LEFT JOIN dashboards d ON d.id = a.dashboard_id
WHERE a.action = 'dashboard' AND a.dashboard_id IS NOT NULL
GROUP BY 1, 2
"""


def dashboard_usage_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dashboard and day: opens, distinct users and title."""
    return usage.dashboard_usage_daily(
        read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "dashboards")
    )


# SQL queries, failures and median run time per database and day.
QUERY_FAILURE_RATES_SQL = """
SELECT database_id, CAST(start_time AS DATE) AS day, count(*) AS queries,
  sum(CASE WHEN status IN ('failed', 'timed_out') THEN 1 ELSE 0 END)::BIGINT AS failed,
  sum(CASE WHEN status IN ('failed', 'timed_out') THEN 1 ELSE 0 END) / count(*) AS failure_rate,
  median(CASE WHEN end_time IS NOT NULL THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END) AS median_s
FROM query_log WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def query_failure_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database and day: queries, failures, failure rate and median run time."""
    return usage.query_failure_rates(read_table(spark, tables_dir, "query_log"))


def _column_import(spark: SparkSession, tables_dir: str, sync: bool) -> DataFrame:
    target = read_table(spark, tables_dir, "dataset_columns")
    imports = read_table(spark, tables_dir, "column_imports")
    result = (merge.sync_columns if sync else merge.upsert_columns)(target, imports)
    run = new_run_dir(spark, "dataset-columns")
    path = merge.write_version(result.target, f"{run}/dataset_columns")
    result.refused.write.parquet(f"{run}/refused_imports")
    if sync:
        result.deleted.write.parquet(f"{run}/deleted_columns")
    return spark.read.parquet(path)


def dataset_column_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import column definitions into the dataset columns (upsert), written as
    a new table version; refused imports are reported beside it."""
    return _column_import(spark, tables_dir, sync=False)


def dataset_column_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import with sync: upsert, then drop unlisted columns of each imported
    datasource; deleted rows and refused imports are reported."""
    return _column_import(spark, tables_dir, sync=True)
