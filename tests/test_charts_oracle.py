"""Chart, metric and report jobs against plain SQL (sf0.01 and odd tables)."""

import pytest

from fanlens.plans import charts
from tests.oracle import assert_same_rows, check_against_sql, duck, spark_rows

CASES = [
    (charts.reading_metrics_job, charts.READING_METRICS_SQL),
    (charts.reading_envelope_job, charts.READING_ENVELOPE_SQL),
    (charts.bucket_metrics_job, charts.BUCKET_METRICS_SQL),
    (charts.column_metrics_job, charts.COLUMN_METRICS_SQL),
    (charts.distinct_count_job, charts.DISTINCT_COUNT_SQL),
    (charts.column_values_job, charts.COLUMN_VALUES_SQL),
    (charts.time_range_readings_job, charts.TIME_RANGE_READINGS_SQL),
    (charts.filter_dimensions_job, charts.FILTER_DIMENSIONS_SQL),
    (charts.filter_metrics_job, charts.FILTER_METRICS_SQL),
    (charts.alert_metrics_job, charts.ALERT_METRICS_SQL),
    (charts.alert_summary_job, charts.ALERT_SUMMARY_SQL),
    (charts.top_rows_job, charts.TOP_ROWS_SQL),
    (charts.top_series_job, charts.TOP_SERIES_SQL),
    (charts.series_contribution_job, charts.SERIES_CONTRIBUTION_SQL),
    (charts.wide_fan_records_job, charts.WIDE_FAN_RECORDS_SQL),
    (charts.agent_overlap_report_job, charts.AGENT_OVERLAP_REPORT_SQL),
    (charts.distinct_readings_job, charts.DISTINCT_READINGS_SQL),
    (charts.sensor_gap_report_job, charts.SENSOR_GAP_REPORT_SQL),
    (charts.rolling_metric_job, charts.ROLLING_METRIC_SQL),
    (charts.period_compare_job, charts.PERIOD_COMPARE_SQL),
    (charts.time_compare_job, charts.TIME_COMPARE_SQL),
    (charts.resample_series_job, charts.RESAMPLE_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_chart_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, tables_dir), tables_dir, sql, rel=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_raw_rows_match_sql_as_a_set(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = spark_rows(charts.raw_rows_job(spark, tables_dir))
    want = duck(tables_dir).execute(charts.RAW_ROWS_SQL).fetchall()
    # Identical rows may swap ranks, so compare the rows and the ranks apart.
    assert sorted(r[0] for r in got) == list(range(1, len(want) + 1))
    assert_same_rows([r[1:] for r in got], [r[1:] for r in want])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_within_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = dict((r[0], r[1]) for r in spark_rows(charts.approx_distinct_count_job(spark, tables_dir)))
    exact = dict(duck(tables_dir).execute(charts.EXACT_DISTINCT_V_SQL).fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        est = got[key]
        if n == 0:
            assert est == 0
        else:
            assert est >= 1 and abs(est - n) <= 0.15 * n, (key, est, n)


EXTRA = [
    (charts.tag_quality_report_job, charts.TAG_QUALITY_REPORT_SQL),
    (charts.sensor_last_seen_job, charts.SENSOR_LAST_SEEN_SQL),
]


@pytest.mark.parametrize("job,sql", EXTRA, ids=[c[0].__name__ for c in EXTRA])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_added_reports_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, tables_dir), tables_dir, sql)
