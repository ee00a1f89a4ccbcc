import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabflow.operators.intervals import held_twice, open_by_hour, rolling_sum
from cabflow.operators.neighbours import previous_row
from cabflow.plans import road_reports, road_sql
from tests.compare import assert_same

DAY = dt.datetime(2023, 1, 31)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("job,sql", [
    (road_reports.concurrent_trips_by_hour, road_sql.CONCURRENT_TRIPS_SQL),
    (road_reports.driver_rolling_hours, road_sql.DRIVER_ROLLING_HOURS_SQL),
    (road_reports.drivers_in_two_vehicles, road_sql.DRIVERS_IN_TWO_VEHICLES_SQL),
    (road_reports.vehicle_handovers, road_sql.VEHICLE_HANDOVERS_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_open_intervals_equal_a_sweep_minute_by_minute(spark):
    pick = random.Random(1)
    trips = []
    for sector in "ab":
        for _ in range(25):
            start = DAY + dt.timedelta(minutes=pick.randrange(0, 3000, 15))
            trips.append((sector, start, start + dt.timedelta(minutes=pick.choice([1, 15, 60, 359, 360]))))
    trips += [("c", DAY, DAY + 5 * HOUR), ("d", DAY + HOUR / 2, DAY + HOUR), ("d", DAY + HOUR, DAY + 2 * HOUR)] + trips[:3]
    want = {}
    for sector in "abcd":
        for hour in range(60):
            first = DAY + hour * HOUR
            open_at = [(sum(s <= m < e for x, s, e in trips if x == sector), -i, m)
                       for i in range(60) for m in [first + dt.timedelta(minutes=i)]]
            peak, _, at = max(open_at)
            if peak:
                want[sector, first] = (peak, at, sum(first <= s < first + HOUR for x, s, _ in trips if x == sector),
                                       round(sum(n for n, *_ in open_at) / 60, 6))
    got = open_by_hour(spark.createDataFrame(trips, "sector string, start timestamp_ntz, end timestamp_ntz"), "sector")
    assert {(r.sector, r.hour): (r.peak, r.peak_at, r.started, round(r.open_hours, 6)) for r in got.collect()} == want
    assert ("c", DAY + 3 * HOUR) in want


def test_rolling_sum_equals_a_loop_over_all_pieces(spark):
    pick = random.Random(2)
    rows = [(pick.choice("xy"), DAY + dt.timedelta(hours=pick.randrange(0, 24 * 9)), pick.randrange(100)) for _ in range(150)]
    rows += [("x", DAY, 7), ("x", DAY, 7), ("x", DAY + 24 * HOUR, 1)]
    got = rolling_sum(spark.createDataFrame(rows, "k string, at timestamp_ntz, v long"), ["k"], "at", "v", "load", piece_days=2)
    want = sorted((k, at, v, sum(w for j, b, w in rows if j == k and at - 24 * HOUR < b <= at)) for k, at, v in rows)
    assert sorted(map(tuple, got.collect())) == want


def test_previous_rows_cross_months(spark):
    """Made-up sequences with equal starts, gaps of a month and NULL ends."""
    pick = random.Random(4)
    rows = list({(pick.choice("pq"), pick.choice([1, 2, 4]), pick.randrange(3), pick.choice("ab"), i) for i in range(60)})
    frame = spark.createDataFrame(rows, "car string, month int, start int, who string, id int").withColumn(
        "end", F.when(F.col("id") % 3 > 0, F.col("id")))
    want, last = {}, defaultdict(lambda: None)
    for car, _, _, who, i in sorted(rows):
        want[i], last[car] = last[car], (who, i if i % 3 else None)
    got = previous_row(frame, ["car"], "month", ["start", "who", "id"], ["who", "end"])
    assert {r.id: r.previous and tuple(r.previous) for r in got.collect()} == want


def test_two_holders_equal_a_sweep_hour_by_hour(spark):
    """Made-up intervals around a month's end, some of them touching, equal or within one another."""
    pick = random.Random(9)
    rows = []
    for key in "abcdef":
        for _ in range(8):
            start = DAY + HOUR * pick.randrange(40)
            rows.append((key, pick.choice("xyz"), start, start + HOUR * pick.randint(1, 6)))
    rows += rows[:4]
    want = {}
    for key in "abcdef":
        for hour in range(50):
            at = DAY + HOUR * hour
            held = {h for k, h, s, e in rows if k == key and s <= at < e}
            if len(held) > 1:
                hours, first, holders = want.get((key, at.date().replace(day=1)), (0, at, set()))
                want[key, at.date().replace(day=1)] = (hours + 1, first, holders | held)
    got = held_twice(spark.createDataFrame(rows, "k string, h string, start timestamp_ntz, end timestamp_ntz"), ["k"], "h").collect()
    assert {(r.k, r.month): (r.hours, r.first_at, r.holders) for r in got} == {k: (h, f, len(s)) for k, (h, f, s) in want.items()}
