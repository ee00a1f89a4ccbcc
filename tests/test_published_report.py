from decimal import Decimal
from itertools import product

import pytest

from cabflow import schemas
from cabflow.plans import indicator_reports, public_report, public_sql, quality_reports, quality_sql
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_consistency_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(quality_reports.indicator_history_consistency(spark, folder), quality_sql.HISTORY_CONSISTENCY_SQL, folder) > 0


def test_vehicle_days_equal_trying_every_number(spark):
    """Made-up figures around what 28 days and a few vehicles allow."""
    def fits(per_day, vehicles, tenths):
        if None in (per_day, vehicles, tenths):
            return True
        return vehicles != 0 and any(n // 28 == per_day and (20 * n + vehicles) // (2 * vehicles) == tenths for n in range(300))

    figures = list(product([None, 0, 1, 2, 5], [None, 0, 1, 3, 7], [None, 0, 1, 5, 80, 93, 94, 187, 280]))
    rows = [(month, str(i), 1000, v, p, a if a is None else Decimal(a) / 10)
            for i, (p, v, a) in enumerate(figures) for month in ("2023-02", "2023-13", "2023-2", "spring")]
    frame = spark.createDataFrame(rows, "Month_Year string, License_Class string, Trips_Per_Day long, Unique_Vehicles long,"
                                        "Vehicles_Per_Day long, Avg_Days_Vehicles_on_Road decimal(9,1)")
    for name in ("Avg_Days_Drivers_on_Road", "Avg_Hours_Per_Day_Per_Vehicle", "Avg_Hours_Per_Day_Per_Driver", "Trips_Per_Day_Shared"):
        frame = frame.selectExpr("*", f"CAST(NULL AS decimal(9,1)) AS {name}")
    broken = quality_reports.broken_rules(frame).where("rule = 'vehicle_days'").collect()
    assert {(r.Month_Year, int(r.License_Class)) for r in broken} == {
        ("2023-02", i) for i, figure in enumerate(figures) if not fits(*figure)}


def test_each_other_rule(spark):
    """One made-up row per rule, at its limit and just above."""
    def row(label, **values):
        return tuple(values.get(c, {"Month_Year": "2023-02", "License_Class": label}.get(c)) for c in schemas.INDICATOR_COLUMNS)

    rows = [row("a", Vehicles_Per_Day=5, Unique_Vehicles=5, Trips_Per_Day=4), row("b", Vehicles_Per_Day=4, Unique_Vehicles=None, Trips_Per_Day=4),
            row("c", Avg_Days_Drivers_on_Road=Decimal("28.1")), row("d", Avg_Days_Drivers_on_Road=Decimal("28.0")),
            row("e", Avg_Hours_Per_Day_Per_Driver=Decimal("24.1")), row("f", Avg_Hours_Per_Day_Per_Vehicle=Decimal("24.0")),
            row("g", Trips_Per_Day_Shared=2, Trips_Per_Day=1), row("h", Trips_Per_Day_Shared=2), row("i")]
    got = quality_reports.broken_rules(spark.createDataFrame(rows, schemas.INDICATOR_SCHEMA)).collect()
    assert {(r.License_Class, r.rule) for r in got} == {
        ("a", "vehicles_per_day"), ("c", "days_on_road"), ("e", "hours_per_day"), ("g", "shared_trips")}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_public_report_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    report = public_report.public_monthly_report(spark, folder, table=f"public_{tables}")
    assert assert_same(report, public_sql.PUBLIC_MONTHLY_REPORT_SQL, folder) > 0


@pytest.mark.parametrize("job,sql", [(indicator_reports.indicator_dashboard_feed, public_sql.DASHBOARD_FEED_SQL),
                                     (indicator_reports.indicator_revision_profile, public_sql.REVISION_PROFILE_SQL)],
                         ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_series_match_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_series_go_on_under_a_new_name(spark):
    """Made-up report rows: a renamed class, a month under both names, a gap and a label that is no month."""
    rows = [("2021-12", "Livery", 10), ("2022-01", "Livery", 1), ("2022-01", "FHV - Livery", 20), ("2022-12", "FHV - Livery", 15),
            ("2022-13", "FHV - Livery", 7), ("2022-01", "Yellow", 5)]
    report = spark.createDataFrame([(*r, *[None] * 11) for r in rows], schemas.INDICATOR_SCHEMA)
    series = indicator_reports.dashboard_series(report).where("measure = 'Trips_Per_Day'").collect()
    got = {(r.License_Class, r.Month_Year): (r.value, r.year_ago, r.change) for r in series}
    assert len(got) == 13 + 1 and got["FHV - Livery", "2022-01"][0] == 20
    assert got["FHV - Livery", "2022-12"] == (15, 10, 0.5) and got["FHV - Livery", "2022-05"] == (None, None, None)


def edition(spark, *labels, trips=1):
    return spark.createDataFrame([("2023-02", label, trips, *[None] * 11) for label in labels], schemas.INDICATOR_SCHEMA)


def shown(spark):
    return {(r.License_Class, r.Trips_Per_Day) for r in spark.table("public_test").collect()}
