"""Shift jobs: monthly runs, backfills, incremental refreshes, loads and previews.

Every public function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds
the trip tables, and returns a ``DataFrame``. Shift functions may run jobs of
their own first, to number shifts. Jobs that write keep their
tables under the session's shared checkpoint folder unless given a path.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.functions.expressions import month_bounds, previous_month
from cabflow.operators import shifts as shift_ops
from cabflow.operators import trips as trip_ops
from cabflow.session import fresh_dir, materialize
from cabflow.sinks.catalog import create_table, month_rows, replace_month, staged_insert
from cabflow.sinks.tables import (LoadReport, assert_key, overwrite_partitions, read_partitioned,
                                  replace_partitions, table_rows)
from cabflow.sources.tables import daily_file_scan as _scan
from cabflow.sources.tables import file_date_in, read_named_daily_files, read_taxi_trips

DEFAULT_MONTH = "2023-01"


def _month_shifts(spark, data_dir, month, vehicle="med", gap="span", rest_hours=4.0):
    trips = trip_ops.clean_month(read_taxi_trips(spark, data_dir, vehicle), month, vehicle)
    return shift_ops.shift_metrics(trips, vehicle, rest_hours=rest_hours, gap=gap)


def shift_metrics(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                  vehicle: str = "med", rest_hours: float = 4.0) -> DataFrame:
    """One row per inferred yellow shift of ``month``."""
    return _month_shifts(spark, data_dir, month, vehicle, "span", rest_hours)


def shift_metrics_green(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Shift metrics of the green fleet, whose vehicle column is ``shl``."""
    return _month_shifts(spark, data_dir, month, "shl")


def shift_metrics_idle_gap(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Shift metrics with the break measured from the previous drop-off to this pickup."""
    return _month_shifts(spark, data_dir, month, "med", gap="idle")


def daily_file_scan(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                    stop: str = "2023-01-31", vehicle: str = "med") -> DataFrame:
    """Rows of the daily files dated in ``[start, stop]``, unchanged."""
    return _scan(read_taxi_trips(spark, data_dir, vehicle), start, stop)


def month_trips_clean(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                      vehicle: str = "med") -> DataFrame:
    """A month of valid trips as the shift job uses them, duration in hours."""
    trips = trip_ops.clean_month(read_taxi_trips(spark, data_dir, vehicle), month, vehicle)
    return trip_ops.trips_for_shift_job(trips, vehicle)


def trip_sessions(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                  vehicle: str = "med") -> DataFrame:
    """Each valid trip of a month with its break from the previous trip and its shift."""
    trips = trip_ops.clean_month(read_taxi_trips(spark, data_dir, vehicle), month, vehicle)
    tagged = shift_ops.tag_shifts(trips, vehicle)
    return tagged.select("hack", vehicle, "pudt", "dodt", "trip_time_secs", "break_from_last",
                         "shift_start", "shift_id")


def trips_with_shift_totals(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                            vehicle: str = "med") -> DataFrame:
    """Every valid trip of a month with its shift's totals repeated, for inspection at trip grain."""
    trips = trip_ops.clean_month(read_taxi_trips(spark, data_dir, vehicle), month, vehicle)
    return shift_ops.trips_with_shift_totals(trips, vehicle).select(
        "hack", vehicle, "pudt", "dodt", "shift_id", *shift_ops.TOTALS)


def shift_preview(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, n: int = 5) -> DataFrame:
    """The ``n`` shifts of a month with the smallest ids: a quick look at the table."""
    return shift_metrics(spark, data_dir, month).where(F.col("shift_id") <= n).orderBy("shift_id")


def all_month_shifts(spark: SparkSession, data_dir: str, vehicle: str = "med") -> DataFrame:
    """Shift metrics of every month at once; equal to the union of monthly runs."""
    trips = trip_ops.clean_all_months(read_taxi_trips(spark, data_dir, vehicle), vehicle)
    return shift_ops.shift_metrics(trips, vehicle)


def shift_rows(spark: SparkSession, data_dir: str, vehicle: str = "med",
               shift_table: str | None = None) -> DataFrame:
    """Shifts of every month: read from ``shift_table`` (as written by ``backfill``) when given,
    otherwise computed from the trips. Reports take either, so a team that keeps the
    table current never recomputes shifts for a report."""
    if shift_table:
        return read_partitioned(spark, shift_table, schemas.shift_table_schema(vehicle))
    return all_month_shifts(spark, data_dir, vehicle)


# ---------------------------------------------------------------- writing jobs


@dataclass
class MonthlyRun:
    """Outcome of one monthly shift run."""
    month: dt.date
    table_path: str
    rejections: dict
    load: LoadReport
    shifts: DataFrame


def run_month(spark: SparkSession, data_dir: str | None, month: str | None = None, vehicle: str = "med",
              table_path: str | None = None, quarantine_path: str | None = None,
              rest_hours: float = 4.0, trips: DataFrame | None = None, as_of=None) -> MonthlyRun:
    """Monthly shift job: read the month's daily files, infer shifts, write the month.

    Steps: scan only the files dated in the month; count rejected rows per
    rule (kept in ``quarantine_path`` when given); build the shifts once into a
    checkpoint; check the key (metric_month, shift_id); replace the month's
    partition of the fleet's shift table; report row counts around the load.
    Rerunning the same month replaces the partition with identical rows, and
    files without a valid trip leave the month empty.

    Without ``month`` the calendar month before ``as_of`` (today) is run. The
    trips come from ``data_dir`` or are given as ``trips``: a catalog table, or a
    folder of files named by date as ``read_named_daily_files`` reads it.
    """
    month = month or previous_month(as_of)
    table_path = table_path or fresh_dir(spark, f"{vehicle}_shift_table")
    first, last, _ = month_bounds(month)
    raw = _scan(read_taxi_trips(spark, data_dir, vehicle) if trips is None else trips, first, last)
    reason = trip_ops.rejection_reason(vehicle)
    with_reason = raw.withColumn("reason", reason)
    if quarantine_path:
        overwrite_partitions(with_reason.where(F.col("reason") != "kept")
                             .withColumn("file_month", F.lit(first)), quarantine_path, "file_month")
    rejections = {r["reason"]: r["rows"] for r in
                  with_reason.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).collect()}

    valid = trip_ops.clean_month(raw, first, vehicle)
    shifts = materialize(shift_ops.shift_metrics(valid, vehicle, rest_hours=rest_hours), f"{vehicle}_month_shifts")
    assert_key(shifts, schemas.SHIFT_KEY, f"{vehicle} shifts of {first}")
    before = table_rows(spark, table_path)
    replace_partitions(shifts, table_path, "metric_month", [first])
    table = read_partitioned(spark, table_path, schemas.shift_table_schema(vehicle))
    after = table.count()
    loaded = table.where(F.col("metric_month") == F.lit(first)).count()
    return MonthlyRun(first, table_path, rejections, LoadReport(before, after, loaded),
                      table.where(F.col("metric_month") == F.lit(first)))


def monthly_shift_run(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                      vehicle: str = "med", table_path: str | None = None) -> DataFrame:
    """The month's rows of the yellow shift table after the monthly job."""
    return run_month(spark, data_dir, month, vehicle, table_path).shifts


def monthly_shift_run_green(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                            table_path: str | None = None) -> DataFrame:
    """The monthly shift job for the green fleet."""
    return run_month(spark, data_dir, month, "shl", table_path).shifts


@dataclass
class ScheduledRun:
    """Outcome of a scheduled run: what the month held, and the load into the shift table."""
    month: dt.date
    rejections: dict
    load: LoadReport
    shifts: DataFrame


def scheduled_run(spark: SparkSession, files_dir: str, cache_path: str, table: str, as_of=None,
                  vehicle: str = "med") -> ScheduledRun:
    """Build last month's shifts from files named by date, cache them and load them into the fleet's shift table.

    The month before ``as_of`` (today) is run; files of other dates aren't read.
    The shifts are built once: the cache (month-partitioned Parquet) takes them after the
    key check, and the catalog table ``table`` takes the cached month. Both then hold
    exactly these shifts, none if no trip was valid. A run that stops in between is made good by the next one.
    """
    month = previous_month(as_of)
    first, last, _ = month_bounds(month)
    cached = run_month(spark, None, month, vehicle, cache_path, trips=read_named_daily_files(spark, files_dir, vehicle, first, last))
    create_table(spark, table, schemas.shift_table_schema(vehicle), "metric_month")
    load = replace_month(spark, cached.shifts, table, first)
    return ScheduledRun(first, cached.rejections, load, month_rows(spark, table, first))


def backfill(spark: SparkSession, data_dir: str, vehicle: str = "med",
             table_path: str | None = None) -> DataFrame:
    """Rebuild a fleet's shift table for every month present, in one Spark job.

    The run month is part of every key, so months never mix, and each month is
    written as its own partition; a rerun replaces each partition with the
    same rows.
    """
    table_path = table_path or fresh_dir(spark, f"{vehicle}_shift_backfill")
    shifts = materialize(all_month_shifts(spark, data_dir, vehicle), f"{vehicle}_all_shifts")
    months = read_taxi_trips(spark, data_dir, vehicle).select(F.trunc("file_date", "month")).distinct().collect()
    replace_partitions(shifts, table_path, "metric_month", [m[0] for m in months])
    return read_partitioned(spark, table_path, schemas.shift_table_schema(vehicle))


def shift_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The yellow shift table rebuilt for every month present."""
    return backfill(spark, data_dir, "med", table_path)


def green_shift_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The green shift table rebuilt for every month present."""
    return backfill(spark, data_dir, "shl", table_path)


def incremental_refresh(spark: SparkSession, trips: DataFrame, cutoff, table_path: str,
                        vehicle: str = "med") -> list[dt.date]:
    """Absorb the files dated after ``cutoff`` by rebuilding only the months they touch.

    A month's shifts depend on all of its files, so a touched month is
    recomputed from every row of that month and replaces its partition whole.
    Returns the months rewritten.
    """
    cutoff = dt.date.fromisoformat(str(cutoff)[:10])
    touched = [r[0] for r in trips.where(F.col("file_date") > F.lit(cutoff))
               .select(F.trunc("file_date", "month")).distinct().collect()]
    if touched:
        # As date ranges, which the scan can use to skip files and row groups.
        month_rows = trips.where(reduce(or_, [file_date_in(*month_bounds(month)[:2]) for month in touched]))
        shifts = materialize(shift_ops.shift_metrics(trip_ops.clean_all_months(month_rows, vehicle), vehicle),
                             f"{vehicle}_touched_shifts")
        replace_partitions(shifts, table_path, "metric_month", touched)
    return sorted(touched)


def shift_incremental_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2023-05-31",
                              table_path: str | None = None) -> DataFrame:
    """Shift table built from files up to ``cutoff``, then refreshed with the later files."""
    table_path = table_path or fresh_dir(spark, "med_shift_incremental")
    trips = read_taxi_trips(spark, data_dir, "med")
    first = trips.where(F.col("file_date") <= F.lit(dt.date.fromisoformat(cutoff)))
    overwrite_partitions(shift_ops.shift_metrics(trip_ops.clean_all_months(first, "med"), "med"),
                         table_path, "metric_month")
    incremental_refresh(spark, trips, cutoff, table_path, "med")
    return read_partitioned(spark, table_path, schemas.shift_table_schema("med"))


def _sound_months(shifts: DataFrame, valid: DataFrame) -> set[dt.date]:
    """Months whose shifts are numbered 1 to N, each once, and hold exactly the month's valid trips."""
    ids = shifts.groupBy("metric_month").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("shift_id").alias("_ids"), F.min("shift_id").alias("_least"),
        F.max("shift_id").alias("_most"), F.sum("trips_per_shift").alias("_held"))
    sound = (F.col("_ids") == F.col("_n")) & (F.col("_least") == 1) & (F.col("_most") == F.col("_n")) & (F.col("_held") == F.col("_trips"))
    return {r[0] for r in ids.join(valid, "metric_month").where(sound).select("metric_month").collect()}


def recover_shift_table(spark: SparkSession, trips: DataFrame, table_path: str, cache_path: str,
                        vehicle: str = "med") -> dict[dt.date, str]:
    """Make a shift table and its cache whole again after losses, month by month.

    A sound month of the table stays as it is. Otherwise a sound cached copy
    replaces it, and if there is none it is rebuilt from the trips. Months are
    replaced whole, and the cache takes what it lacks from the table, so a run
    that stops is finished by the next. Returns where each month came from:
    ``table``, ``cache`` or ``trips``.
    """
    schema = schemas.shift_table_schema(vehicle)
    table, cache = (read_partitioned(spark, path, schema) for path in (table_path, cache_path))
    valid = materialize(trip_ops.clean_all_months(trips, vehicle).groupBy(F.col(trip_ops.RUN_MONTH).alias("metric_month"))
                        .agg(F.count(F.lit(1)).alias("_trips")), "valid_trips")
    in_table, in_cache = _sound_months(table, valid), _sound_months(cache, valid)
    months = {r[0] for df in (valid, table, cache) for r in df.select("metric_month").distinct().collect()}
    source = {m: "table" if m in in_table else "cache" if m in in_cache else "trips" for m in sorted(months)}

    def replace(shifts: DataFrame, path: str, lost: list[dt.date]) -> None:
        replace_partitions(materialize(shifts.where(F.col("metric_month").isin(lost)), "restored_shifts"), path, "metric_month", lost)

    if cached := [m for m in source if source[m] == "cache"]:
        replace(cache, table_path, cached)
    if lost := [m for m in source if source[m] == "trips"]:
        rows = trips.where(reduce(or_, [file_date_in(*month_bounds(m)[:2]) for m in lost]))
        replace(shift_ops.shift_metrics(trip_ops.clean_all_months(rows, vehicle), vehicle), table_path, lost)
    if stale := [m for m in source if m not in in_cache]:
        replace(read_partitioned(spark, table_path, schema), cache_path, stale)
    return source


def load_audit(spark: SparkSession, data_dir: str, vehicle: str = "med",
               table_path: str | None = None) -> DataFrame:
    """Load every month in order into an empty table, counting rows around each load."""
    table_path = table_path or fresh_dir(spark, f"{vehicle}_shift_audit")
    trips = trip_ops.clean_all_months(read_taxi_trips(spark, data_dir, vehicle), vehicle)
    months = sorted(r[0] for r in trips.select(trip_ops.RUN_MONTH).distinct().collect())
    shifts = materialize(shift_ops.shift_metrics(trips, vehicle), f"{vehicle}_audit_shifts")
    rows = []
    for month in months:
        before = table_rows(spark, table_path)
        overwrite_partitions(shifts.where(F.col("metric_month") == F.lit(month)), table_path, "metric_month")
        after = table_rows(spark, table_path)
        rows.append((month, before, after, after - before))
    return spark.createDataFrame(
        rows, "metric_month date, records_before bigint, records_after bigint, loaded bigint")


def shift_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the yellow shift table before and after each monthly load."""
    return load_audit(spark, data_dir, "med")


def database_load(spark: SparkSession, data_dir: str, month: str, target: str,
                  vehicle: str = "med") -> LoadReport:
    """Load a month of shifts into the catalog table ``target`` through a staging table.

    Nothing is loaded, and ``KeyViolation`` is raised, if the target already
    holds any (metric_month, shift_id) of the month.
    """
    shifts = _month_shifts(spark, data_dir, month, vehicle)
    return staged_insert(spark, shifts, target, schemas.SHIFT_KEY)


def shift_database_load(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                        target: str | None = None) -> DataFrame:
    """The target table's rows for ``month`` after loading it through a staging table."""
    target = target or f"med_monthly_shift_metrics_{uuid.uuid4().hex[:8]}"
    create_table(spark, target, schemas.shift_table_schema("med"), "metric_month")
    database_load(spark, data_dir, month, target, "med")
    return month_rows(spark, target, month_bounds(month)[0])


# Break thresholds, in hours, compared by the break sensitivity report.
BREAK_HOURS = (2.0, 3.0, 4.0, 5.0, 6.0)


def shift_break_sensitivity(spark: SparkSession, data_dir: str, vehicle: str = "med",
                            rest_hours=BREAK_HOURS) -> DataFrame:
    """Shifts per month under several break thresholds, showing how the four-hour rule shapes the table.

    For each threshold and month: shifts, trips, mean trips per shift and
    mean shift hours (over shifts with an end). The trips are read once per
    threshold; no shift ids are assigned since only counts are reported.
    """
    trips = trip_ops.clean_all_months(read_taxi_trips(spark, data_dir, vehicle), vehicle)
    parts = []
    for rest in rest_hours:
        shifts = shift_ops.shift_metrics(trips, vehicle, rest_hours=rest, number=False)
        parts.append(shifts.groupBy("metric_month").agg(
            F.count(F.lit(1)).alias("shifts"), F.sum("trips_per_shift").cast("long").alias("trips"),
            F.avg("trips_per_shift").alias("avg_trips_per_shift"),
            F.avg("total_hours_per_shift").alias("avg_total_hours"))
            .select(F.lit(float(rest)).alias("rest_hours"), "metric_month", "shifts", "trips",
                    "avg_trips_per_shift", "avg_total_hours"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
