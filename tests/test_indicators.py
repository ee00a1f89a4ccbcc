import datetime as dt
import random
import re

import pytest

from cabflow.operators import indicators as ind
from cabflow.operators.indicators import ConflictingRows
from cabflow.schemas import BASE_SCHEMA, FHV_TRIP_SCHEMA, HV_TRIP_SCHEMA


def test_conflicting_feeds_fail(spark):
    from cabflow.operators import indicators as ind
    cols = "Month_Year string, License_Class string, Trips_Per_Day long"
    a = spark.createDataFrame([("2020-02", "FHV - High Volume", 30)], cols)
    b = spark.createDataFrame([("2020-02", "FHV - High Volume", 12)], cols)
    with pytest.raises(ConflictingRows):
        ind.assert_no_conflicts(ind.combine_feeds(a, b))
    ind.assert_no_conflicts(ind.combine_feeds(a, a))


def test_trips_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    """Made-up trips, some without a driver, vehicle or route, in parts of about 50 rows."""
    monkeypatch.setattr(ind, "TASK_ROWS", 50)
    pick = random.Random(3)
    trips = [(pick.choice("ab"), 2023010100 + 100 * pick.randrange(5) + pick.randrange(24), pick.choice([None, *"defgh"]),
              pick.choice([None, *"uvwxyz"]), pick.choice([None, "r"])) for _ in range(1000)]
    rows = spark.createDataFrame(trips, "g string, _hour int, _driver string, _vehicle string, _route string").selectExpr(
        "*", "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS _pickup", "1L AS _minutes", "2L AS _secs")
    counts = ind.activity_counts(rows, ["g"])
    assert ind._parts(rows) == 41 and "REPARTITION_BY_NUM" in counts._jdf.queryExecution().toString()
    for r in counts.collect():
        mine = [t for t in trips if t[0] == r.g]
        assert (r.n, r.minutes, r.secs, r.shared) == (len(mine), len(mine), 2 * len(mine), sum(t[4] is not None for t in mine))
        for side, at in (("driver", 2), ("vehicle", 3)):
            hours = {(t[at], t[1]) for t in mine if t[at]}
            days = {(e, h // 100) for e, h in hours}
            assert (r[f"D_{side}"], r[f"DD_{side}"], r[f"DH_{side}"]) == (len({e for e, _ in hours}), len(days), len(hours))


def test_days_and_entities_are_counted_in_bounded_parts_too(spark, monkeypatch):
    """However few partitions a shuffle has, no step that still holds drivers and vehicles is dealt into only those."""
    monkeypatch.setattr(ind, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr(
        "'a' AS g", "2023010100 + CAST(id % 24 AS INT) AS _hour", "CAST(id AS STRING) AS _driver", "CAST(id AS STRING) AS _vehicle",
        "'r' AS _route", "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS _pickup", "1L AS _minutes", "2L AS _secs")
    plan = ind.activity_counts(rows, ["g"])._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)
    assert {parts for keys, parts in dealt if "_entity" in keys} == {"41"}


def test_large_tables_are_dealt_into_few_enough_parts_to_write_them_as_they_come(spark, monkeypatch):
    """Beyond 200 parts, a task would keep all rows it deals out in memory; then the parts grow first."""
    monkeypatch.setattr(ind, "TASK_ROWS", 2)
    assert ind._parts(spark.range(150)) == 151
    assert ind._parts(spark.range(1000)) == 200
    monkeypatch.setattr(ind, "LARGE_TASK_ROWS", 5)
    assert ind._parts(spark.range(1000)) == 400


def test_hours_of_a_day_are_counted_without_a_row_for_each(spark):
    """Made-up trips of every hour key a day can have, and without one; a day's hours take one row of an aggregation, not many."""
    hours = [2023010100 + h for h in range(100)] + [2023010200, 2023010249, 2023010250, None]
    rows = spark.createDataFrame([(h, d) for d in "ab" for h in 2 * hours], "_hour int, _driver string").selectExpr(
        "*", "'m' AS g", "IF(_driver = 'a', 'v', NULL) AS _vehicle", "'r' AS _route",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS _pickup", "1L AS _minutes", "2L AS _secs")
    counts = ind.activity_counts(rows, ["g"])
    assert not re.search(r"Aggregate\(keys=\[[^\]]*_hour", counts._jdf.queryExecution().executedPlan().toString())
    r = counts.first()
    assert (r.n, r.D_driver, r.DD_driver, r.DH_driver) == (416, 2, 6, 208)
    assert (r.D_vehicle, r.DD_vehicle, r.DH_vehicle) == (1, 3, 104)


def _keeps_hour_rows(df) -> bool:
    return bool(re.search(r"Aggregate\(keys=\[[^\]]*_hour", df._jdf.queryExecution().executedPlan().toString()))


def _feeds(spark):
    """Made-up trips of one driver at three hours of a day in both feeds, and the base of the traditional ones."""
    at = [(2023050100 + h, dt.datetime(2023, 5, 1, h)) for h in (0, 7, 7, 23)]
    fhv = spark.createDataFrame([(key, "B1", "d", "v", t, t) for key, t in at], FHV_TRIP_SCHEMA)
    hv = spark.createDataFrame([(key, "d", "v", t, 60, None) for key, t in at], HV_TRIP_SCHEMA)
    return fhv, hv, spark.createDataFrame([("B1", "BK", "base")], BASE_SCHEMA)


def test_high_volume_report_keeps_no_row_for_each_hour(spark):
    report = ind.hv_indicators(_feeds(spark)[1])
    assert not _keeps_hour_rows(report)
    assert [(r.Unique_Drivers, r.Avg_Hours_Per_Day_Per_Driver) for r in report.collect()] == [(1, 3)]


def test_search_for_conflicts_keeps_no_row_for_each_hour(spark):
    fhv, hv, bases = _feeds(spark)
    app_base = bases.selectExpr("LIC_NO", "'APP' AS lic_class", "base_name")
    conflicts = ind.key_conflicts(ind.combine_feeds(ind.fhv_indicators(fhv, app_base), ind.hv_indicators(hv)))
    assert not _keeps_hour_rows(conflicts)
    assert [tuple(r) for r in conflicts.collect()] == [("2023-05", ind.HV_LABEL, 2)]
