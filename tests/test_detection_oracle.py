"""Detector jobs against plain SQL at sf0.01 and on the odd tables."""

import pytest

from fanlens.plans import detection
from tests.oracle import check_against_sql

CASES = [
    (detection.range_alerts_job, detection.RANGE_ALERTS_SQL),
    (detection.tumbling_alerts_job, detection.TUMBLING_ALERTS_SQL),
    (detection.sliding_alerts_job, detection.SLIDING_ALERTS_SQL),
    (detection.sliding_variance_alerts_job, detection.SLIDING_VARIANCE_ALERTS_SQL),
    (detection.alert_rate_by_tag_hour_job, detection.ALERT_RATE_BY_TAG_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_detection_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, tables_dir), tables_dir, sql, rel=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_alert_episodes_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    check_against_sql(detection.alert_episodes_job(spark, tables_dir), tables_dir, detection.ALERT_EPISODES_SQL)
