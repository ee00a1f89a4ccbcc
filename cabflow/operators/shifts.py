"""Shift metrics: one row per inferred shift, with counts, hours and takings.

Trips collapse into partial shifts per (driver, vehicle, pickup day) in the
stage that orders them; the partial shifts are stitched across days and
combined into shifts. Every measure is decomposable (minimum, sums, and the
last drop-off as a maximum over an ordering key), so combining partial shifts
gives exactly the shift's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.expressions import (MICROS_PER_HOUR, elapsed_micros, epoch_micros,
                                           round_half_even_2, shift_type, weekday_name)
from cabflow.operators.sessions import (BORDER_AGGS, CHUNK, LOCAL, MAX_CHUNK_ROWS, SESSION_NO, WEIGHT,
                                        collapse_hot_copies, label_trips, sessionize, stitch, store_chunks,
                                        tag_chunks)
from cabflow.operators.trips import RUN_MONTH
from cabflow.schemas import TRIP_MEASURES

# Columns that order trips with equal pickup and drop-off, so that equal trips always take the same places.
_TIEBREAK = ["trip_time_secs"] + TRIP_MEASURES

_SHIFT_SUMS = [("distance", "distance_per_shift"), ("fare", "fare_per_shift"), ("tip", "tip_per_shift"),
               ("improveSurch", "surcharge_per_shift"), ("total_amount", "total_amount_per_shift")]

# Offset that makes microsecond timestamps from 1653 to 2286 positive and below 2e16.
_US_SHIFT = 10 ** 16
_US_SCALE = 10 ** 17


def tag_shifts(trips: DataFrame, vehicle: str = "med", rest_hours: float = 4.0, gap: str = "span",
               chunk: str = "day") -> DataFrame:
    """Valid trips (with ``run_month``) tagged with their break, shift start and shift id."""
    extra = [c for c in _TIEBREAK if c in trips.columns]
    return sessionize(trips, [RUN_MONTH, "hack", vehicle], rest_hours=rest_hours, gap=gap,
                      tiebreak=extra, chunk=chunk)


def _last_dropoff_order():
    """Decimal key ordering trips by (pickup, drop-off); NULL where the drop-off is NULL."""
    p = (epoch_micros(F.col("pudt")) + F.lit(_US_SHIFT)).cast("decimal(38,0)")
    d = (epoch_micros(F.col("dodt")) + F.lit(_US_SHIFT)).cast("decimal(38,0)")
    return F.when(F.col("dodt").isNotNull(), p * F.lit(_US_SCALE).cast("decimal(38,0)") + d)


def _finish(shifts: DataFrame, vehicle: str) -> DataFrame:
    total = round_half_even_2(elapsed_micros(F.col("shift_start_time"), F.col("shift_end_time"))
                              / F.lit(float(MICROS_PER_HOUR)))
    trip = round_half_even_2(F.col("_trip_secs") / F.lit(3600.0))
    return (shifts
            .withColumn("total_hours_per_shift", total)
            .withColumn("trip_hours_per_shift", trip)
            .withColumn("cruise_hours_per_shift",
                        round_half_even_2(F.col("total_hours_per_shift") - F.col("trip_hours_per_shift")))
            .select("hack", vehicle, F.col("shift_id").cast("long").alias("shift_id"),
                    "shift_start_time", "shift_end_time", F.col("trips_per_shift").cast("long"),
                    "total_hours_per_shift", "trip_hours_per_shift", "cruise_hours_per_shift",
                    *[F.coalesce(F.col(dst), F.lit(0.0)).alias(dst) for _, dst in _SHIFT_SUMS],
                    shift_type(F.col("shift_start_time")).alias("shift_type"),
                    weekday_name(F.col("shift_start_time")).alias("metric_weekday"),
                    F.col(RUN_MONTH).alias("metric_month")))


def shift_metrics(trips: DataFrame, vehicle: str = "med", rest_hours: float = 4.0, gap: str = "span",
                  chunk: str = "day", number: bool = True, max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Valid trips (with ``run_month``) to the 17-column shift table, one row per shift.

    ``shift_end_time`` is the last non-NULL drop-off in pickup order, not the
    latest one; hours are rounded to 2 places (halves to even) before the
    cruise hours are taken as their difference; money and distance sums skip
    NULLs and are 0 when all are NULL.

    The trips are shuffled once, on (month, driver, vehicle, pickup day). Each
    day's runs collapse into partial shifts in the same stage, and the partial
    shifts are stitched and combined: every aggregate here is decomposable.
    ``number=False`` leaves ``shift_id`` NULL and skips the month-wide
    numbering, for callers that only count shifts. Chunks holding more than
    ``max_chunk_rows`` rows have their identical trips collapsed first (see
    ``collapse_hot_copies``), so a mass of repeated rows never lands in one task.
    """
    return join_partial_shifts(partial_shifts(trips, vehicle, rest_hours, gap, chunk, max_chunk_rows),
                               vehicle, rest_hours, gap, number)


def partial_shifts(trips: DataFrame, vehicle: str = "med", rest_hours: float = 4.0, gap: str = "span",
                   chunk: str = "day", max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Valid trips (with ``run_month``) to runs within a pickup day (``_chunk``); each day depends on its own trips only."""
    keys = [RUN_MONTH, "hack", vehicle]
    extra = [c for c in _TIEBREAK if c in trips.columns]
    trips = collapse_hot_copies(trips, keys, chunk, max_chunk_rows)
    return _partial_shifts(tag_chunks(trips, keys, rest_hours, gap, extra, chunk), keys)


def join_partial_shifts(partials: DataFrame, vehicle: str = "med", rest_hours: float = 4.0, gap: str = "span",
                        number: bool = True) -> DataFrame:
    """The shift table from the ``partial_shifts`` of whole months."""
    keys = [RUN_MONTH, "hack", vehicle]
    return _whole_shifts(stitch(partials, keys, rest_hours, gap, number=number), keys, vehicle, number)


def _partial_shifts(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run of a chunk with everything its shift is combined from."""
    order, w = _last_dropoff_order(), F.col(WEIGHT)
    return tagged.groupBy(*keys, CHUNK, LOCAL).agg(
        *[f().alias(n) for n, f in BORDER_AGGS.items()],
        F.max(order).alias("_end_order"),
        F.max_by("dodt", order).alias("_end"),
        F.sum(w).alias("_trips"),
        F.sum(F.col("trip_time_secs") * w).alias("_secs"),
        *[F.sum(F.col(src) * w).alias(dst) for src, dst in _SHIFT_SUMS])


def _whole_shifts(stitched: DataFrame, keys: list[str], vehicle: str, number: bool = True) -> DataFrame:
    """The shift table from stitched partial shifts."""
    shifts = stitched.groupBy(*keys, "shift_id" if number else SESSION_NO).agg(
        F.min("_first_pudt").alias("shift_start_time"),
        F.max_by("_end", F.col("_end_order")).alias("shift_end_time"),
        F.sum("_trips").alias("trips_per_shift"),
        F.sum("_secs").alias("_trip_secs"),
        *[F.sum(dst).alias(dst) for _, dst in _SHIFT_SUMS])
    if not number:
        shifts = shifts.withColumn("shift_id", F.lit(None).cast("long"))
    return _finish(shifts, vehicle)


TOTALS = ["trips_per_shift", "shift_end_time", "total_hours_per_shift", "trip_hours_per_shift", "cruise_hours_per_shift",
          "fare_per_shift"]


def trips_with_shift_totals(trips: DataFrame, vehicle: str = "med", columns: Sequence[str] = TOTALS) -> DataFrame:
    """Valid trips (with ``run_month``) with ``shift_id`` and ``columns`` of their shift repeated.

    The totals join the partial shifts, about a tenth of the rows, and reach the
    trips together with the shift id, so the trips are shuffled once.
    """
    keys = [RUN_MONTH, "hack", vehicle]
    stored = store_chunks(trips, keys, tiebreak=[c for c in _TIEBREAK if c in trips.columns])
    stitched = stitch(_partial_shifts(stored, keys), keys)
    totals = _whole_shifts(stitched, keys, vehicle).select(F.col("metric_month").alias(RUN_MONTH), "shift_id", *columns)
    runs = stitched.select(*keys, CHUNK, LOCAL, "shift_id").join(totals, [RUN_MONTH, "shift_id"])
    return label_trips(stored, runs, keys, ["shift_id", *columns]).select(*trips.columns, "shift_id", *columns)


def shift_totals_by_window(tagged: DataFrame, vehicle: str = "med") -> DataFrame:
    """The same totals computed with window aggregates over each shift, with no join."""
    w = Window.partitionBy(RUN_MONTH, "shift_id")
    total = round_half_even_2(elapsed_micros(F.min("pudt").over(w),
                                             F.max_by("dodt", _last_dropoff_order()).over(w))
                              / F.lit(float(MICROS_PER_HOUR)))
    trip = round_half_even_2(F.sum("trip_time_secs").over(w) / F.lit(3600.0))
    return (tagged
            .withColumn("trips_per_shift", F.count(F.lit(1)).over(w))
            .withColumn("shift_end_time", F.max_by("dodt", _last_dropoff_order()).over(w))
            .withColumn("total_hours_per_shift", total)
            .withColumn("trip_hours_per_shift", trip)
            .withColumn("cruise_hours_per_shift",
                        round_half_even_2(F.col("total_hours_per_shift") - F.col("trip_hours_per_shift")))
            .withColumn("fare_per_shift", F.coalesce(F.sum("fare").over(w), F.lit(0.0))))
