"""Monthly fleet indicators from trip records.

The report counts, per month and licence class, trips and exact distinct
drivers, vehicles, entity-days and entity-hours. Six exact distinct counts
are computed as one chain of aggregations instead of Spark's generic
multi-distinct plan: each trip becomes a driver-side and a vehicle-side row,
which collapse to entity-days that mark their hours as bits, then to entities
and finally groups. Few rows share an entity and day, so they are dealt into
parts of bounded size before anything is counted: by entity and day for hours
and days, then by entity. A task's memory hardly grows with the table, however
few partitions a shuffle has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.expressions import (day_of_key, days_in_month, int_div, minute_boundaries,
                                           month_label, ratio_1dp, ym_of_key)
from cabflow.operators.joins import sized_broadcast
from cabflow.schemas import INDICATOR_COLUMNS

HV_LABEL = "FHV - High Volume"
# Licence classes of the base list and their report labels; other classes pass through.
CLASS_LABELS = {"APP": "FHV - High Volume", "BK": "FHV - Black Car", "LV": "FHV - Livery", "LX": "FHV - Lux Limo"}
# Base classes left out of the report (a NULL class is left out as well).
EXCLUDED_CLASSES = ["PR", "VN", "GR"]
MAX_FHV_MINUTES = 360
MAX_HV_SECS = 21600
# Driver and vehicle rows counted by one task: at most about the first number, and no fewer than the second just to be parallel.
TASK_ROWS, SMALL_TASK_ROWS = 400_000, 50_000
# A task that deals rows into more parts than this (Spark's spark.shuffle.sort.bypassMergeThreshold) keeps all of them in
# memory. So there are no more parts until each has as many rows as the second number, which take about as much.
MOST_PARTS, LARGE_TASK_ROWS = 200, 5_000_000


def class_label(lic_class: Column) -> Column:
    expr = None
    for code, label in CLASS_LABELS.items():
        expr = (F.when(lic_class == code, label) if expr is None else expr.when(lic_class == code, label))
    return expr.otherwise(lic_class)


def hour_window(start: int | None, end: int | None) -> Column:
    """``start <= datetimeid < end``; an open bound is left out. NULL keys never pass."""
    cond = F.col("datetimeid").isNotNull()
    if start is not None:
        cond = cond & (F.col("datetimeid") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("datetimeid") < F.lit(end))
    return cond


def fhv_report_input(fhv: DataFrame, bases: DataFrame, start: int | None = None,
                     end: int | None = None) -> DataFrame:
    """Traditional trips that count toward the report, labelled with their class.

    Every base-list row with the trip's base joins (a base listed twice counts
    its trips twice); trips of unlisted bases drop out. The base list is a
    small dimension and is broadcast after a size check.
    """
    trips = (fhv.where(hour_window(start, end))
             .where(F.col("tlc_drivers_license_number").isNotNull() & F.col("Dispatching_base_num").isNotNull())
             .select("datetimeid", "Dispatching_base_num", "tlc_drivers_license_number", "license_plate",
                     "pickup_datetime", "dropoff_datetime"))
    dim = sized_broadcast(bases.where(F.col("lic_class").isNotNull() & ~F.col("lic_class").isin(EXCLUDED_CLASSES))
                          .select("LIC_NO", "lic_class"), source=bases)
    joined = trips.join(dim, trips["Dispatching_base_num"] == dim["LIC_NO"], "inner")
    minutes = minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (joined.where(minutes < MAX_FHV_MINUTES)
            .select(ym_of_key(F.col("datetimeid")).alias("ym"),
                    class_label(F.col("lic_class")).alias("License_Class"),
                    F.col("datetimeid").alias("_hour"),
                    F.col("tlc_drivers_license_number").alias("_driver"),
                    F.col("license_plate").alias("_vehicle"),
                    F.col("pickup_datetime").alias("_pickup"),
                    minutes.alias("_minutes"),
                    F.lit(None).cast("long").alias("_secs"),
                    F.lit(None).cast("string").alias("_route")))


def hv_report_input(hv: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """High-volume trips that count toward the report."""
    return (hv.where(hour_window(start, end))
            .where(F.col("tlc_driver_license_num").isNotNull() & (F.col("trip_time") < MAX_HV_SECS))
            .select(ym_of_key(F.col("datetimeid")).alias("ym"),
                    F.lit(HV_LABEL).alias("License_Class"),
                    F.col("datetimeid").alias("_hour"),
                    F.col("tlc_driver_license_num").alias("_driver"),
                    F.col("license_plate").alias("_vehicle"),
                    F.col("pickup_datetime").alias("_pickup"),
                    F.lit(None).cast("long").alias("_minutes"),
                    F.col("trip_time").alias("_secs"),
                    F.col("route_id").alias("_route")))


def _parts(trips: DataFrame) -> int:
    """How many parts the driver and vehicle rows of ``trips`` are dealt into."""
    n = 2 * trips.count()
    usual = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 1 + max(n // TASK_ROWS, min(n // SMALL_TASK_ROWS, usual - 1))
    return min(parts, max(MOST_PARTS, n // LARGE_TASK_ROWS))


def _hour_bits(hour: Column) -> list[Column]:
    """The last two digits of an hour key as one bit out of 100, in two numbers of 50; no hour counts as one of its own."""
    digits = F.pmod(F.coalesce(hour, F.lit(0)), F.lit(100))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(digits, F.lit(50)))
    return [F.when(digits < 50, bit).otherwise(0), F.when(digits >= 50, bit).otherwise(0)]


def activity_counts(rows: DataFrame, group: Sequence[str], sums: Sequence[str] = ("minutes", "secs")) -> DataFrame:
    """Trip counts, sums and exact distinct counts per group.

    ``rows`` carries ``group`` columns, ``_hour`` (``yyyyMMddHH``),
    ``_driver``, ``_vehicle``, ``_pickup``, ``_route`` and, for each name in
    ``sums``, a column of that name behind an underscore. The result has per group: ``n``,
    ``first_pickup``, the sums, ``shared`` and, for both ``driver`` and
    ``vehicle``: ``D_<e>`` distinct entities, ``DD_<e>`` distinct
    (day, entity) and ``DH_<e>`` distinct (hour, entity), all over NULL-free
    tuples only.
    """
    group = list(group)
    sides = F.explode(F.array(
        F.struct(F.lit("driver").alias("side"), F.col("_driver").alias("entity")),
        F.struct(F.lit("vehicle").alias("side"), F.col("_vehicle").alias("entity"))))
    is_driver = F.col("_side") == "driver"
    early, late = _hour_bits(F.col("_hour"))
    x = (rows.select(*group, "_hour", "_pickup", *[f"_{c}" for c in sums], "_route", sides.alias("_s"))
         .select(*group, day_of_key(F.col("_hour")).alias("_day"), early.alias("_early"), late.alias("_late"),
                 F.col("_s.side").alias("_side"), F.col("_s.entity").alias("_entity"),
                 # Trip measures ride on the driver side only, so each trip counts once.
                 F.when(is_driver, 1).otherwise(0).alias("_n"),
                 F.when(is_driver, F.col("_pickup")).alias("_pickup"),
                 *[F.when(is_driver, F.col(f"_{c}")).alias(f"_{c}") for c in sums],
                 F.when(is_driver & F.col("_route").isNotNull(), 1).otherwise(0).alias("_shared")))
    carry = [F.sum("_n").alias("_n"), F.min("_pickup").alias("_pickup"), F.sum("_shared").alias("_shared"),
             *[F.sum(f"_{c}").alias(f"_{c}") for c in sums]]
    # Rows without a vehicle count nothing on that side.
    x = x.where(is_driver | F.col("_entity").isNotNull())
    parts = _parts(rows)
    hours = F.bit_count(F.bit_or("_early")) + F.bit_count(F.bit_or("_late"))
    days = (x.repartition(parts, "_side", "_entity", "_day")
            .groupBy(*group, "_side", "_entity", "_day").agg(hours.alias("_hours"), *carry))
    ents = days.repartition(parts, "_side", "_entity").groupBy(*group, "_side", "_entity").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("_hours").alias("_hours"), *carry)
    out = [F.sum("_n").alias("n"), F.min("_pickup").alias("first_pickup"), F.sum("_shared").alias("shared"),
           *[F.sum(f"_{c}").alias(c) for c in sums]]
    for side in ("driver", "vehicle"):
        real = (F.col("_side") == side) & F.col("_entity").isNotNull()
        out += [F.count(F.when(real, 1)).alias(f"D_{side}"),
                F.coalesce(F.sum(F.when(real, F.col("_days"))), F.lit(0)).alias(f"DD_{side}"),
                F.coalesce(F.sum(F.when(real, F.col("_hours"))), F.lit(0)).alias(f"DH_{side}")]
    return ents.groupBy(*group).agg(*out)


def report_rows(counts: DataFrame, feed: str) -> DataFrame:
    """Report columns from ``activity_counts`` grouped by (``ym``, ``License_Class``).

    Per-day rates divide by the length of the month holding the group's
    earliest pickup and truncate; averages round to 1 place, halves away from
    zero; a zero divisor gives NULL.
    """
    days = days_in_month(F.col("first_pickup"))
    if feed == "fhv":
        minutes = int_div(F.col("minutes"), F.col("n")).cast("decimal(9,1)")
        shared = F.lit(None).cast("long")
    else:
        minutes = ratio_1dp(F.col("secs"), F.lit(60) * F.col("n"))
        shared = int_div(F.col("shared"), days)
    return counts.select(
        month_label(F.col("ym")).alias("Month_Year"),
        F.col("License_Class"),
        int_div(F.col("n"), days).alias("Trips_Per_Day"),
        F.lit(None).cast("long").alias("Farebox_Per_Day"),
        F.col("D_driver").cast("long").alias("Unique_Drivers"),
        F.col("D_vehicle").cast("long").alias("Unique_Vehicles"),
        int_div(F.col("DD_vehicle"), days).alias("Vehicles_Per_Day"),
        ratio_1dp(F.col("DD_vehicle"), F.col("D_vehicle")).alias("Avg_Days_Vehicles_on_Road"),
        ratio_1dp(F.col("DH_vehicle"), F.col("DD_vehicle")).alias("Avg_Hours_Per_Day_Per_Vehicle"),
        ratio_1dp(F.col("DD_driver"), F.col("D_driver")).alias("Avg_Days_Drivers_on_Road"),
        ratio_1dp(F.col("DH_driver"), F.col("DD_driver")).alias("Avg_Hours_Per_Day_Per_Driver"),
        minutes.alias("Avg_Minutes_Per_Trip"),
        F.lit(None).cast("decimal(9,1)").alias("Percent_of_Trips_Paid_with_Credit_Card"),
        shared.alias("Trips_Per_Day_Shared"))


def fhv_indicators(fhv: DataFrame, bases: DataFrame, start: int | None = None,
                   end: int | None = None) -> DataFrame:
    """Report rows of traditional for-hire trips per month and licence class."""
    rows = fhv_report_input(fhv, bases, start, end)
    return report_rows(activity_counts(rows, ["ym", "License_Class"]), "fhv").select(*INDICATOR_COLUMNS)


def hv_indicators(hv: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Report rows of high-volume trips per month."""
    rows = hv_report_input(hv, start, end)
    return report_rows(activity_counts(rows, ["ym", "License_Class"]), "hv").select(*INDICATOR_COLUMNS)


class ConflictingRows(ValueError):
    """Two different report rows share one (Month_Year, License_Class)."""


def combine_feeds(fhv_rows: DataFrame, hv_rows: DataFrame) -> DataFrame:
    """Both feeds' report rows with identical rows kept once (counts are never added)."""
    return fhv_rows.unionByName(hv_rows).distinct()


def key_conflicts(report: DataFrame, key: Sequence[str] = ("Month_Year", "License_Class")) -> DataFrame:
    """Keys held by more than one distinct row, with their number of rows."""
    return (report.groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") > 1))


def assert_no_conflicts(report: DataFrame) -> None:
    bad = key_conflicts(report).limit(5).collect()
    if bad:
        raise ConflictingRows(f"different report rows for one key: {[tuple(r) for r in bad]}")
