import datetime as dt

import pytest
from pyspark.sql import Row

from glucose_engine.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.period_report, reports.PERIOD_REPORT_SQL),
    (reports.time_in_range, reports.TIME_IN_RANGE_SQL),
    (reports.daily_time_in_range, reports.DAILY_TIME_IN_RANGE_SQL),
    (reports.condition_time_in_range, reports.CONDITION_TIME_IN_RANGE_SQL),
    (reports.activity_summary, reports.ACTIVITY_SUMMARY_SQL),
    (reports.daily_diary_totals, reports.DAILY_DIARY_TOTALS_SQL),
    (reports.latest_readings, reports.LATEST_READINGS_SQL),
    (reports.recent_glucose_hba1c, reports.RECENT_GLUCOSE_HBA1C_SQL),
    (reports.last_positive_carbs, reports.LAST_POSITIVE_CARBS_SQL),
    (reports.measurement_list, reports.MEASUREMENT_LIST_SQL),
    (reports.user_profile_view, reports.USER_PROFILE_VIEW_SQL),
    (reports.approx_active_users, reports.APPROX_ACTIVE_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql) >= 0
