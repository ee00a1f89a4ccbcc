"""Validation of taxi trips for the shift job.

A trip is valid for month ``M`` when its daily file is dated in ``M``, its
pickup lies in ``M`` (half-open: before the next month's first instant), its
recorded duration is known and at most six hours, and driver and vehicle are
known. Repeated rows stay repeated: each delivered row is a trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.expressions import month_bounds
from cabflow.sources.tables import file_date_in

MAX_TRIP_SECS = 21600
RUN_MONTH = "run_month"

# Validation rules of the shift job, in the order a rejected row is charged to.
REJECTION_RULES = ["no_pickup", "leakage", "no_duration", "too_long", "no_driver", "no_vehicle"]


def _ts(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def valid_trip(vehicle: str, max_trip_secs: int = MAX_TRIP_SECS) -> Column:
    """Row-level rules that do not depend on the month."""
    return (F.col("trip_time_secs").isNotNull() & (F.col("trip_time_secs") <= max_trip_secs)
            & F.col("hack").isNotNull() & F.col(vehicle).isNotNull())


def clean_month(trips: DataFrame, month, vehicle: str = "med",
                max_trip_secs: int = MAX_TRIP_SECS, inclusive_end: bool = False) -> DataFrame:
    """Valid trips of one month, tagged with ``run_month``.

    ``inclusive_end=True`` also keeps a pickup at exactly 00:00 of the next
    month, as a per-file reader that trusts its own file set would.
    """
    first, last, nxt = month_bounds(month)
    upper = F.col("pudt") <= _ts(nxt) if inclusive_end else F.col("pudt") < _ts(nxt)
    return (trips.where(file_date_in(first, last))
            .where((F.col("pudt") >= _ts(first)) & upper)
            .where(valid_trip(vehicle, max_trip_secs))
            .withColumn(RUN_MONTH, F.lit(first)))


def clean_all_months(trips: DataFrame, vehicle: str = "med",
                     max_trip_secs: int = MAX_TRIP_SECS) -> DataFrame:
    """Valid trips of every month at once, each tagged with its file month.

    A trip belongs to the month of its daily file and is kept only if its
    pickup falls in that month, so the result is the union of independent
    monthly runs.
    """
    run_month = F.trunc(F.col("file_date"), "month")
    return (trips.withColumn(RUN_MONTH, run_month)
            .where(F.col("pudt").isNotNull()
                   & (F.trunc(F.to_date(F.col("pudt")), "month") == F.col(RUN_MONTH)))
            .where(valid_trip(vehicle, max_trip_secs)))


def rejection_reason(vehicle: str = "med", max_trip_secs: int = MAX_TRIP_SECS) -> Column:
    """First validation rule a row fails, or ``'kept'``."""
    file_month = F.trunc(F.col("file_date"), "month")
    pickup_month = F.trunc(F.to_date(F.col("pudt")), "month")
    return (F.when(F.col("pudt").isNull(), "no_pickup")
            .when(pickup_month != file_month, "leakage")
            .when(F.col("trip_time_secs").isNull(), "no_duration")
            .when(F.col("trip_time_secs") > max_trip_secs, "too_long")
            .when(F.col("hack").isNull(), "no_driver")
            .when(F.col(vehicle).isNull(), "no_vehicle")
            .otherwise("kept"))


def trips_for_shift_job(trips: DataFrame, vehicle: str = "med") -> DataFrame:
    """The trip columns the shift job reads, with the duration in hours."""
    return trips.select(
        "hack", vehicle, "pudt", "dodt", "fare", "surcharge", "mtaTax", "tip", "tolls",
        "improveSurch", "distance", "ehailFee",
        (F.col("trip_time_secs") / F.lit(3600.0)).alias("trip_time_hours"), "total_amount")
