"""Usage report jobs against plain SQL (sf0.01 and odd tables)."""

import pytest

from fanlens.plans import usage
from tests.oracle import check_against_sql

CASES = [
    (usage.recent_activity_job, usage.RECENT_ACTIVITY_SQL),
    (usage.favourite_objects_job, usage.FAVOURITE_OBJECTS_SQL),
    (usage.owned_or_favourite_job, usage.OWNED_OR_FAVOURITE_SQL),
    (usage.visible_objects_job, usage.VISIBLE_OBJECTS_SQL),
    (usage.activity_per_day_job, usage.ACTIVITY_PER_DAY_SQL),
    (usage.search_query_log_job, usage.SEARCH_QUERY_LOG_SQL),
    (usage.queries_changed_since_job, usage.QUERIES_CHANGED_SINCE_SQL),
    (usage.objects_owned_by_job, usage.OBJECTS_OWNED_BY_SQL),
    (usage.latest_per_key_job, usage.LATEST_PER_KEY_SQL),
    (usage.dashboard_usage_daily_job, usage.DASHBOARD_USAGE_DAILY_SQL),
    (usage.query_failure_rates_job, usage.QUERY_FAILURE_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_usage_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, tables_dir), tables_dir, sql, rel=1e-9)
