import pytest

from cabflow.plans import shift_jobs as sj
from cabflow.plans import shift_sql as q
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (sj.shift_metrics, q.SHIFT_METRICS_SQL),
    (sj.shift_metrics_green, q.SHIFT_METRICS_GREEN_SQL),
    (sj.shift_metrics_idle_gap, q.SHIFT_METRICS_IDLE_GAP_SQL),
    (sj.shift_preview, q.SHIFT_PREVIEW_SQL),
    (sj.month_trips_clean, q.MONTH_TRIPS_CLEAN_SQL),
    (sj.daily_file_scan, q.DAILY_FILE_SCAN_SQL),
    (sj.trip_sessions, q.TRIP_SESSIONS_SQL),
    (sj.trips_with_shift_totals, q.TRIPS_WITH_SHIFT_TOTALS_SQL),
    (sj.shift_backfill, q.SHIFT_BACKFILL_SQL),
    (sj.green_shift_backfill, q.GREEN_SHIFT_BACKFILL_SQL),
    (sj.monthly_shift_run, q.SHIFT_METRICS_SQL),
    (sj.shift_incremental_refresh, q.SHIFT_BACKFILL_SQL),
    (sj.shift_break_sensitivity, q.SHIFT_BREAK_SENSITIVITY_SQL),
])
def test_shift_jobs_match_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", [
    (sj.shift_metrics, q.SHIFT_METRICS_SQL),
    (sj.shift_metrics_idle_gap, q.SHIFT_METRICS_IDLE_GAP_SQL),
    (sj.trip_sessions, q.TRIP_SESSIONS_SQL),
    (sj.shift_backfill, q.SHIFT_BACKFILL_SQL),
])
def test_shift_jobs_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
