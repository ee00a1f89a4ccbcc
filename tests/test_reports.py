import pytest

from cabflow.plans import fhv_reports as fr
from cabflow.plans import fleet_reports as fl
from cabflow.plans import fleet_sql as fs
from cabflow.plans import quality_reports as qr
from cabflow.plans import quality_sql as qs
from tests.compare import assert_same

CASES = [
    (qr.trip_rejections, qs.TRIP_REJECTIONS_SQL),
    (qr.feed_trip_rejections, qs.FEED_TRIP_REJECTIONS_SQL),
    (qr.hour_key_mismatch, qs.HOUR_KEY_MISMATCH_SQL),
    (qr.misfiled_trips, qs.MISFILED_TRIPS_SQL),
    (qr.late_file_arrivals, qs.LATE_FILE_ARRIVALS_SQL),
    (qr.repeated_trip_rows, qs.REPEATED_TRIP_ROWS_SQL),
    (qr.duration_mismatch_trips, qs.DURATION_MISMATCH_TRIPS_SQL),
    (qr.trip_amount_consistency, qs.TRIP_AMOUNT_CONSISTENCY_SQL),
    (qr.base_list_violations, qs.BASE_LIST_VIOLATIONS_SQL),
    (qr.shift_reconciliation, qs.SHIFT_RECONCILIATION_SQL),
    (qr.shift_months_present, qs.SHIFT_MONTHS_PRESENT_SQL),
    (qr.overlapping_trips, qs.OVERLAPPING_TRIPS_SQL),
    (qr.driver_rest_gaps, qs.DRIVER_REST_GAPS_SQL),
    (qr.negative_cruise_shifts, qs.NEGATIVE_CRUISE_SHIFTS_SQL),
    (qr.trip_delivery_gaps, qs.TRIP_DELIVERY_GAPS_SQL),
    (qr.identifier_spellings, qs.IDENTIFIER_SPELLINGS_SQL),
    (fl.shift_metrics_multi_fleet, fs.MULTI_FLEET_SHIFTS_SQL),
    (fl.taxi_trip_union, fs.TAXI_TRIP_UNION_SQL),
    (fl.driver_monthly_summary, fs.DRIVER_MONTHLY_SUMMARY_SQL),
    (fl.vehicle_daily_utilization, fs.VEHICLE_DAILY_UTILIZATION_SQL),
    (fl.shift_length_histogram, fs.SHIFT_LENGTH_HISTOGRAM_SQL),
    (fl.shift_start_profile, fs.SHIFT_START_PROFILE_SQL),
    (fl.earnings_per_hour_by_shift_type, fs.EARNINGS_PER_HOUR_BY_SHIFT_TYPE_SQL),
    (fl.top_drivers_by_takings, fs.TOP_DRIVERS_BY_TAKINGS_SQL),
    (fl.vehicle_shared_drivers, fs.VEHICLE_SHARED_DRIVERS_SQL),
    (fl.shift_daily_fleet_summary, fs.SHIFT_DAILY_FLEET_SUMMARY_SQL),
    (fl.fleet_monthly_kpis, fs.FLEET_MONTHLY_KPIS_SQL),
    (fl.tip_rate_by_hour, fs.TIP_RATE_BY_HOUR_SQL),
    (fr.base_monthly_activity, fs.BASE_MONTHLY_ACTIVITY_SQL),
    (fr.cross_sector_drivers, fs.CROSS_SECTOR_DRIVERS_SQL),
    (fr.hv_hourly_supply, fs.HV_HOURLY_SUPPLY_SQL),
    (fr.hv_shared_ride_stats, fs.HV_SHARED_RIDE_STATS_SQL),
    (fr.class_daily_indicators, fs.CLASS_DAILY_INDICATORS_SQL),
    (fr.hv_driver_days_on_road, fs.HV_DRIVER_DAYS_ON_ROAD_SQL),
    (fr.hv_trip_minutes_by_hour, fs.HV_TRIP_MINUTES_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_reports_read_a_written_shift_table(spark, sf001, workdir):
    from cabflow.plans import shift_jobs
    table = f"{workdir}/shifts"
    shift_jobs.backfill(spark, sf001, "med", table)
    for job in (fl.driver_monthly_summary, fl.top_drivers_by_takings, qr.shift_reconciliation,
                qr.negative_cruise_shifts):
        computed = sorted(map(tuple, job(spark, sf001).collect()))
        stored = sorted(map(tuple, job(spark, sf001, shift_table=table).collect()))
        assert computed == stored, job.__name__
