"""DuckDB statements for the final state of the streaming jobs."""

from cabflow.plans.fleet_sql import HV_HOURLY_SUPPLY_SQL
from cabflow.plans.indicator_sql import monthly_indicators_sql
from cabflow.plans.shift_sql import SHIFT_BACKFILL_SQL

STREAMING_SHIFT_METRICS_SQL = SHIFT_BACKFILL_SQL
STREAMING_HOURLY_TRIP_COUNTS_SQL = HV_HOURLY_SUPPLY_SQL
STREAMING_MONTHLY_INDICATORS_SQL = monthly_indicators_sql(None, None)
STREAMING_TRIP_DEDUP_SQL = "SELECT DISTINCT * FROM med_trips"
STREAMING_LATE_TRIP_MONITOR_SQL = """
SELECT file_date, count(*) AS trips, count(*) FILTER (WHERE pudt IS NULL) AS no_pickup,
       count(*) FILTER (WHERE date_diff('day', CAST(pudt AS DATE), file_date) > 1) AS late,
       count(*) FILTER (WHERE date_trunc('month', pudt) <> date_trunc('month', file_date)) AS leaked,
       CAST(max(date_diff('day', CAST(pudt AS DATE), file_date)) AS INTEGER) AS max_lag_days
FROM med_trips GROUP BY 1"""
