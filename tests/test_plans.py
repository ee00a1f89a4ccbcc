"""Physical plan checks: no Python UDF, pushed filters, pruned columns, one trip scan."""

import re

import pytest

from cabflow.operators import numbering, sessions
from cabflow.plans import fhv_reports, fleet_reports, model_reports, shift_jobs


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [shift_jobs.shift_metrics, shift_jobs.trip_sessions, fleet_reports.fleet_monthly_kpis,
                                 
                                 fhv_reports.class_daily_indicators])
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_month_filter_reaches_the_scan(spark, sf001):
    plan = _plan(shift_jobs.month_trips_clean(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for f in ("file_date,2023-01-01", "file_date,2023-01-31", "pudt,2023-01-01", "pudt,2023-02-01",
              "trip_time_secs,21600"):
        assert f in pushed


@pytest.mark.parametrize("job", [shift_jobs.trip_sessions, shift_jobs.trips_with_shift_totals, model_reports.shift_features])
def test_trips_are_read_and_shuffled_once(spark, sf001, monkeypatch, job):
    """Looks at every stage: the stored trips, the runs built from them, and the labelled trips."""
    plans = []

    def noting(store):
        def stored(df, *args):
            plans.append(_plan(df))
            return store(df, *args)
        return stored

    for module, name in ((sessions, "materialize_by"), (sessions, "materialize"), (numbering, "materialize")):
        monkeypatch.setattr(module, name, noting(getattr(module, name)))
    # As for tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans.append(_plan(job(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(len(re.findall(r"Location: [^\n]*med_trips\.parquet", plan)) for plan in plans) == 1
    assert plans[0].count("Arguments: hashpartitioning") == 1
    readers = [plan for plan in plans[1:] if "trip_chunks" in plan]
    assert len(readers) == 2
    for plan in readers:
        tree = plan[:plan.index("\n(1) ")].splitlines()
        at = next(i for i, line in enumerate(tree) if "Scan parquet" in line and re.search(
            rf"\({re.search(r'[(]([0-9]+)[)]', line).group(1)}\) Scan parquet[^\0]*?Location: [^\n]*trip_chunks", plan))
        # Between the stored trips and the first operator that makes fewer rows of them, nothing shuffles.
        above = [line for line in reversed(tree[:at]) if "Exchange" in line or "Aggregate" in line or "Join" in line]
        assert above and "Exchange" not in above[0], plan
