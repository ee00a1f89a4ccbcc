"""Hand-worked cases on small made-up rows: shift boundaries, indicator counting, upsert rules, bounds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.functions.expressions import lookback_bounds, month_bounds
from cabflow.operators import indicators as ind
from cabflow.operators import shifts as shift_ops
from cabflow.operators import trips as trip_ops

D = dt.datetime


def _trips(spark, rows):
    schema = schemas.taxi_trip_schema("med")
    full = []
    for hack, med, pudt, dodt, secs, fare in rows:
        full.append((dt.date(2019, 1, 31), hack, med, pudt, dodt, secs, fare,
                     None, None, None, None, None, None, None, None))
    return spark.createDataFrame(full, schema)


CASE_A = [
    ("A", "M1", D(2019, 1, 7, 8, 0), D(2019, 1, 7, 8, 30), 1800, 10.0),
    ("A", "M1", D(2019, 1, 7, 9, 0), D(2019, 1, 7, 9, 15), 900, 5.0),
    ("A", "M1", D(2019, 1, 7, 12, 45), D(2019, 1, 7, 13, 0), 900, 7.0),
    ("A", "M2", D(2019, 1, 7, 13, 10), D(2019, 1, 7, 13, 17, 30), 450, None),
    ("B", "M1", D(2019, 1, 31, 22, 0), D(2019, 1, 31, 23, 0), 3600, 20.0),
    ("B", "M1", D(2019, 1, 31, 22, 15), D(2019, 1, 31, 22, 30), 900, 4.0),
    ("B", "M1", D(2019, 2, 1, 0, 0), D(2019, 2, 1, 0, 15), 900, 6.0),
    ("C", "M3", D(2018, 12, 31, 23, 59), D(2019, 1, 1, 0, 10), 660, 8.0),
    ("C", "M3", D(2019, 1, 10, 12, 0), D(2019, 1, 10, 18, 0), 21600, 90.0),
    ("C", "M3", D(2019, 1, 11, 6, 0), D(2019, 1, 11, 12, 0, 1), 21601, 91.0),
]


def _shifts(spark, gap="span", chunk="day"):
    trips = trip_ops.clean_month(_trips(spark, CASE_A), "2019-01", "med")
    out = shift_ops.shift_metrics(trips, "med", gap=gap, chunk=chunk).orderBy("shift_id").collect()
    return [(r.shift_id, r.hack, r.med, r.shift_start_time, r.shift_end_time, r.trips_per_shift,
             r.total_hours_per_shift, r.trip_hours_per_shift, r.cruise_hours_per_shift, r.fare_per_shift,
             r.shift_type, r.metric_weekday, r.metric_month) for r in out]


@pytest.mark.parametrize("chunk", ["day", "hour"])
def test_case_a_shift_boundaries(spark, chunk):
    jan = dt.date(2019, 1, 1)
    assert _shifts(spark, chunk=chunk) == [
        (1, "A", "M1", D(2019, 1, 7, 8, 0), D(2019, 1, 7, 9, 15), 2, 1.25, 0.75, 0.5, 15.0, "AM", "Monday", jan),
        (2, "A", "M1", D(2019, 1, 7, 12, 45), D(2019, 1, 7, 13, 0), 1, 0.25, 0.25, 0.0, 7.0, "PM", "Monday", jan),
        (3, "A", "M2", D(2019, 1, 7, 13, 10), D(2019, 1, 7, 13, 17, 30), 1, 0.12, 0.12, 0.0, 0.0, "PM", "Monday",
         jan),
        (4, "B", "M1", D(2019, 1, 31, 22, 0), D(2019, 1, 31, 22, 30), 2, 0.5, 1.25, -0.75, 24.0, "PM", "Thursday",
         jan),
        (5, "C", "M3", D(2019, 1, 10, 12, 0), D(2019, 1, 10, 18, 0), 1, 6.0, 6.0, 0.0, 90.0, "PM", "Thursday", jan),
    ]


def test_case_a_idle_gap_merges_the_first_two_shifts(spark):
    rows = _shifts(spark, gap="idle")
    first = rows[0]
    assert first[:3] == (1, "A", "M1") and first[5:9] == (3, 5.0, 1.0, 4.0)
    assert len(rows) == 4


def test_shifts_do_not_depend_on_row_order_or_partitioning(spark):
    trips = trip_ops.clean_month(_trips(spark, CASE_A), "2019-01", "med")
    shuffled = trips.repartition(7, "fare").sortWithinPartitions(F.rand(3))
    a = sorted(map(tuple, shift_ops.shift_metrics(trips, "med").collect()))
    b = sorted(map(tuple, shift_ops.shift_metrics(shuffled, "med").collect()))
    assert a == b


def test_null_dropoff_opens_a_shift_and_sums_default_to_zero(spark):
    rows = [("A", "M1", D(2019, 1, 7, 8, 0), D(2019, 1, 7, 8, 30), 1800, None),
            ("A", "M1", D(2019, 1, 7, 8, 40), None, 600, None),
            ("A", "M1", D(2019, 1, 7, 9, 0), D(2019, 1, 7, 9, 10), 600, None)]
    trips = trip_ops.clean_month(_trips(spark, rows), "2019-01", "med")
    out = shift_ops.shift_metrics(trips, "med").orderBy("shift_id").collect()
    assert [r.trips_per_shift for r in out] == [1, 2]
    assert out[1].shift_end_time == D(2019, 1, 7, 9, 10) and out[1].fare_per_shift == 0.0


def test_a_shift_spanning_midnight_is_stitched_across_chunks(spark):
    rows = [("A", "M1", D(2019, 1, 7, 22, 0), D(2019, 1, 7, 23, 30), 5400, 10.0),
            ("A", "M1", D(2019, 1, 7, 23, 50), D(2019, 1, 8, 0, 40), 3000, 10.0),
            ("A", "M1", D(2019, 1, 8, 1, 0), D(2019, 1, 8, 1, 30), 1800, 10.0),
            ("A", "M1", D(2019, 1, 8, 9, 0), D(2019, 1, 8, 9, 30), 1800, 10.0)]
    trips = trip_ops.clean_month(_trips(spark, rows), "2019-01", "med")
    out = shift_ops.shift_metrics(trips, "med").orderBy("shift_id").collect()
    assert [(r.shift_id, r.trips_per_shift, r.total_hours_per_shift) for r in out] == [(1, 3, 3.5), (2, 1, 0.5)]


def _fhv_case(spark, copies=1):
    bases = spark.createDataFrame([("B1", "BK", "x"), ("B2", "PR", "y"), ("B3", None, "z")], schemas.BASE_SCHEMA)
    rows = [("B1", "D1", "P1", D(2020, 2, 3, 8, 0, 59), D(2020, 2, 3, 8, 1, 0)),
            ("B1", "D1", "P1", D(2020, 2, 3, 9, 0), D(2020, 2, 3, 9, 10, 59)),
            ("B1", "D1", "P1", D(2020, 2, 4, 9, 0), D(2020, 2, 4, 9, 20)),
            ("B1", "D2", None, D(2020, 2, 4, 10, 0), D(2020, 2, 4, 10, 4)),
            ("B1", "D2", "P2", D(2020, 2, 5, 0, 0, 59), D(2020, 2, 5, 6, 0)),
            ("B1", None, "P2", D(2020, 2, 6, 8, 0), D(2020, 2, 6, 8, 10)),
            ("B2", "D3", "P3", D(2020, 2, 6, 8, 0), D(2020, 2, 6, 8, 10)),
            ("B3", "D3", "P3", D(2020, 2, 6, 8, 0), D(2020, 2, 6, 8, 10)),
            ("B9", "D3", "P3", D(2020, 2, 6, 8, 0), D(2020, 2, 6, 8, 10))]
    fhv = spark.createDataFrame(
        [(p.year * 1000000 + p.month * 10000 + p.day * 100 + p.hour, b, d, pl, p, q)
         for b, d, pl, p, q in rows] * copies, schemas.FHV_TRIP_SCHEMA)
    hv_rows = [("D1", "P1", D(2020, 2, 3, 8, 0), 600, "R1"), ("D1", "P1", D(2020, 2, 3, 8, 30), 870, None),
               ("D1", "P1", D(2020, 2, 4, 8, 0), 21600, None)]
    hv = spark.createDataFrame(
        [(p.year * 1000000 + p.month * 10000 + p.day * 100 + p.hour, d, pl, p, t, r) for d, pl, p, t, r in hv_rows]
        * copies, schemas.HV_TRIP_SCHEMA)
    start, end = lookback_bounds("2020-02-15")
    return ind.fhv_indicators(fhv, bases, start, end).collect(), ind.hv_indicators(hv, start, end).collect()


def _dec(x):
    return Decimal(x)


def test_case_b_indicators(spark):
    fhv, hv = _fhv_case(spark)
    assert len(fhv) == 1 and len(hv) == 1
    f, h = fhv[0], hv[0]
    assert (f.Month_Year, f.License_Class, f.Trips_Per_Day, f.Unique_Drivers, f.Unique_Vehicles,
            f.Vehicles_Per_Day) == ("2020-02", "FHV - Black Car", 0, 2, 1, 0)
    assert (f.Avg_Days_Vehicles_on_Road, f.Avg_Hours_Per_Day_Per_Vehicle, f.Avg_Days_Drivers_on_Road,
            f.Avg_Hours_Per_Day_Per_Driver, f.Avg_Minutes_Per_Trip) == tuple(map(_dec, ["2.0", "1.5", "1.5", "1.3",
                                                                                       "8.0"]))
    assert f.Trips_Per_Day_Shared is None and f.Farebox_Per_Day is None
    assert (h.License_Class, h.Trips_Per_Day, h.Unique_Drivers, h.Unique_Vehicles, h.Vehicles_Per_Day) == \
        ("FHV - High Volume", 0, 1, 1, 0)
    assert (h.Avg_Days_Vehicles_on_Road, h.Avg_Hours_Per_Day_Per_Vehicle, h.Avg_Days_Drivers_on_Road,
            h.Avg_Hours_Per_Day_Per_Driver, h.Avg_Minutes_Per_Trip) == tuple(map(_dec, ["1.0", "1.0", "1.0", "1.0",
                                                                                       "12.3"]))
    assert h.Trips_Per_Day_Shared == 0


def test_case_b_repeated_rows_change_only_trips_per_day(spark):
    fhv, hv = _fhv_case(spark, copies=15)
    assert fhv[0].Trips_Per_Day == 2 and hv[0].Trips_Per_Day == 1
    assert fhv[0].Avg_Minutes_Per_Trip == Decimal("8.0") and hv[0].Avg_Minutes_Per_Trip == Decimal("12.3")


def _report_row(month, cls, trips, farebox, card):
    return (month, cls, trips, farebox, None, None, None, None, None, None, None, None,
            None if card is None else Decimal(card), None)


def test_case_c_conflicting_source_raises_before_writing(spark):
    a = spark.createDataFrame([_report_row("2020-02", "FHV - High Volume", 30, None, None)], schemas.INDICATOR_SCHEMA)
    b = spark.createDataFrame([_report_row("2020-02", "FHV - High Volume", 12, None, None)], schemas.INDICATOR_SCHEMA)
    with pytest.raises(ind.ConflictingRows):
        ind.assert_no_conflicts(ind.combine_feeds(a, b))


def test_case_d_bounds():
    assert lookback_bounds("2021-07-13") == (2021040100, 2021080100)
    assert lookback_bounds("2020-01-31") == (2019100100, 2020020100)
    first, last, nxt = month_bounds("2020-02")
    assert (first, last, nxt) == (dt.date(2020, 2, 1), dt.date(2020, 2, 29), dt.date(2020, 3, 1))


def _copies(spark, n, dodt):
    rows = [("A", "M1", D(2019, 1, 7, 8, 0), D(2019, 1, 7, 8, 20), 1200, 10.0)]
    rows += [("A", "M1", D(2019, 1, 7, 9, 0), dodt, 1800, 12.5)] * n
    rows += [("A", "M1", D(2019, 1, 7, 9, 40), D(2019, 1, 7, 9, 50), 600, 7.0)]
    return trip_ops.clean_month(_trips(spark, rows), "2019-01", "med")


@pytest.mark.parametrize("dodt", [D(2019, 1, 7, 9, 30), None, D(2019, 1, 7, 13, 30)],
                         ids=["joins_shift", "null_dropoff", "four_hour_span"])
def test_hot_copies_collapse_to_the_same_shifts(spark, dodt):
    # 400 made-up copies of one trip make a chunk far above the hot-chunk bound of 50 rows.
    trips = _copies(spark, 400, dodt)
    plain = sorted(map(tuple, shift_ops.shift_metrics(trips, "med").collect()))
    collapsed = sorted(map(tuple, shift_ops.shift_metrics(trips, "med", max_chunk_rows=50).collect()))
    assert collapsed == plain
    assert sum(r[5] for r in plain) == 402


def test_collapsing_every_chunk_keeps_month_results(spark, sf001):
    from cabflow.sources.tables import read_taxi_trips
    trips = trip_ops.clean_month(read_taxi_trips(spark, sf001, "med"), "2023-01", "med")
    a = sorted(map(tuple, shift_ops.shift_metrics(trips, "med").collect()))
    b = sorted(map(tuple, shift_ops.shift_metrics(trips, "med", max_chunk_rows=1).collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:9] == y[:9] and x[14:] == y[14:]
        assert all(abs(p - q) < 1e-6 for p, q in zip(x[9:14], y[9:14]))


def test_previous_trip_across_midnight_keeps_null_dropoff_last(spark):
    from pyspark.sql import Window

    from cabflow.operators.sessions import previous_trip, trip_order
    rows = [("A", "M1", D(2019, 1, 7, 22, 0), D(2019, 1, 7, 23, 0), 3600, 1.0),
            ("A", "M1", D(2019, 1, 7, 23, 30), None, 600, 2.0),
            ("A", "M1", D(2019, 1, 7, 23, 30), D(2019, 1, 7, 23, 45), 900, 3.0),
            ("A", "M1", D(2019, 1, 9, 0, 10), D(2019, 1, 9, 0, 20), 600, 4.0),
            ("B", "M1", D(2019, 1, 9, 1, 0), D(2019, 1, 9, 1, 5), 300, 5.0)]
    trips = _trips(spark, rows)
    got = sorted((r.fare, r.prev_pudt, r.prev_dodt, r._has_prev)
                 for r in previous_trip(trips, ["hack", "med"], ["trip_time_secs"]).collect())
    w = Window.partitionBy("hack", "med").orderBy(*trip_order(["trip_time_secs"]))
    plain = trips.select("fare", F.lag("pudt").over(w).alias("p"), F.lag("dodt").over(w).alias("d"),
                         F.lag(F.lit(1)).over(w).isNotNull().alias("h"))
    assert got == sorted(tuple(r) for r in plain.collect())
    assert (4.0, D(2019, 1, 7, 23, 30), None, True) in got
