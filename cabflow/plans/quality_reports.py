"""Quality reports over the trip tables and the shift table.

Each function takes ``(spark, data_dir, ...)`` and returns a lazy
``DataFrame``; all of them read whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.expressions import elapsed_micros, first_of_month, ym_of_key
from cabflow.operators import quality as qo
from cabflow.operators import trips as trip_ops
from cabflow.operators.sessions import previous_trip
from cabflow.plans.shift_jobs import DEFAULT_MONTH, backfill, shift_rows
from cabflow.schemas import TRIP_MEASURES
from cabflow.session import fresh_dir
from cabflow.sinks.tables import overwrite_partitions
from cabflow.sources.tables import (read_bases, read_fhv_trips, read_hv_trips, read_indicator_history,
                                    read_pooled_taxi_trips, read_table, read_taxi_trips)

FLEETS = ("med", "shl")


def _both_fleets(spark, data_dir, fn) -> DataFrame:
    out = None
    for fleet in FLEETS:
        part = fn(read_taxi_trips(spark, data_dir, fleet), fleet)
        out = part if out is None else out.unionByName(part)
    return out


def trip_rejections(spark: SparkSession, data_dir: str, vehicle: str = "med",
                    quarantine_path: str | None = None) -> DataFrame:
    """Rows of each file month's files per first validation rule failed (or ``kept``).

    Rejected rows are written, with their reason, to a quarantine table
    partitioned by file month.
    """
    quarantine_path = quarantine_path or fresh_dir(spark, f"{vehicle}_trip_quarantine")
    rows = (read_taxi_trips(spark, data_dir, vehicle)
            .withColumn("file_month", F.trunc("file_date", "month"))
            .withColumn("reason", trip_ops.rejection_reason(vehicle)))
    overwrite_partitions(rows.where(F.col("reason") != "kept"), quarantine_path, "file_month")
    return qo.count_by(rows, ["file_month", "reason"])


def feed_trip_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips removed by each indicator rule, per feed and month of the hour key."""
    fhv = qo.fhv_rejection_reason(read_fhv_trips(spark, data_dir), read_bases(spark, data_dir))
    hv = read_hv_trips(spark, data_dir).withColumn("reason", qo.hv_rejection_reason())
    out = None
    for feed, df in (("fhv", fhv), ("hv", hv)):
        part = (df.where(F.col("reason") != "kept")
                .groupBy(F.lit(feed).alias("feed"),
                         ym_of_key(F.col("datetimeid")).alias("ym"), "reason")
                .agg(F.count(F.lit(1)).alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def hour_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips whose hour key disagrees with their pickup time, per feed and month."""
    return (qo.hour_key_mismatches(read_fhv_trips(spark, data_dir), "fhv")
            .unionByName(qo.hour_key_mismatches(read_hv_trips(spark, data_dir), "hv")))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered in a daily file of another month than their pickup."""
    def one(df, fleet):
        return (df.where(F.col("pudt").isNotNull())
                .select(F.lit(fleet).alias("fleet"), F.trunc("file_date", "month").alias("file_month"),
                        first_of_month(F.col("pudt")).alias("pickup_month"))
                .where(F.col("file_month") != F.col("pickup_month"))
                .groupBy("fleet", "file_month", "pickup_month").agg(F.count(F.lit(1)).alias("trips")))
    return _both_fleets(spark, data_dir, one)


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between pickup and delivering file, bucketed per fleet and pickup month."""
    def one(df, fleet):
        lag = F.datediff(F.col("file_date"), F.to_date(F.col("pudt")))
        bucket = (F.when(lag < 0, "early").when(lag == 0, "0").when(lag == 1, "1")
                  .when(lag <= 7, "2-7").when(lag <= 31, "8-31").otherwise("32+"))
        return (df.where(F.col("pudt").isNotNull())
                .groupBy(F.lit(fleet).alias("fleet"), first_of_month(F.col("pudt")).alias("pickup_month"),
                         bucket.alias("bucket"))
                .agg(F.count(F.lit(1)).alias("trips")))
    counts = _both_fleets(spark, data_dir, one)
    w = Window.partitionBy("fleet", "pickup_month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows delivered more than once, identical in every column, per table and day."""
    parts = [qo.repeated_rows(read_taxi_trips(spark, data_dir, "med"), "med_trips", F.col("file_date")),
             qo.repeated_rows(read_taxi_trips(spark, data_dir, "shl"), "shl_trips", F.col("file_date")),
             qo.repeated_rows(read_fhv_trips(spark, data_dir), "fhv_trips", F.to_date("pickup_datetime")),
             qo.repeated_rows(read_hv_trips(spark, data_dir), "hv_trips", F.to_date("pickup_datetime"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duration_mismatch_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose recorded duration disagrees with their timestamps by more than a minute."""
    return qo.duration_mismatches(read_taxi_trips(spark, data_dir, "med"), "med")


def trip_amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose total differs from the sum of its fare parts, by fleet and pickup month."""
    parts_cols = ["fare", "surcharge", "mtaTax", "tip", "tolls", "improveSurch", "ehailFee"]

    def one(df, fleet):
        parts = None
        for c in parts_cols:
            term = F.coalesce(F.col(c), F.lit(0.0))
            parts = term if parts is None else parts + term
        bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - parts) > 0.005)
        return (df.where(F.col("pudt").isNotNull())
                .groupBy(F.lit(fleet).alias("fleet"), first_of_month(F.col("pudt")).alias("month"))
                .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(bad, 1)).alias("inconsistent"),
                     F.count(F.when(F.col("fare") < 0, 1)).alias("negative_fare")))
    return _both_fleets(spark, data_dir, one)


def base_list_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence numbers listed more than once in the base list."""
    bases = read_bases(spark, data_dir)
    per_key = bases.groupBy("LIC_NO").agg(F.count(F.lit(1)).alias("listings"),
                                          F.countDistinct("lic_class").alias("classes"))
    distinct_rows = bases.distinct().groupBy("LIC_NO").agg(F.count(F.lit(1)).alias("_variants"))
    return (per_key.where(F.col("listings") > 1).join(distinct_rows, on="LIC_NO")
            .select("LIC_NO", "listings", "classes", (F.col("_variants") == 1).alias("identical_only")))


def shift_reconciliation(spark: SparkSession, data_dir: str, vehicle: str = "med",
                         shift_table: str | None = None) -> DataFrame:
    """Per month: valid trips against trips in shifts, and whether shift ids are dense."""
    clean = (trip_ops.clean_all_months(read_taxi_trips(spark, data_dir, vehicle), vehicle)
             .groupBy(F.col(trip_ops.RUN_MONTH).alias("metric_month"))
             .agg(F.count(F.lit(1)).alias("clean_trips")))
    shifts = (shift_rows(spark, data_dir, vehicle, shift_table).groupBy("metric_month")
              .agg(F.sum("trips_per_shift").alias("shift_trips"), F.count(F.lit(1)).alias("shifts"),
                   F.min("shift_id").alias("_lo"), F.max("shift_id").alias("_hi"),
                   F.countDistinct("shift_id").alias("_ids")))
    j = clean.join(shifts, on="metric_month", how="full_outer")
    dense = (F.col("_lo") == 1) & (F.col("_hi") == F.col("shifts")) & (F.col("_ids") == F.col("shifts"))
    return j.select("metric_month", F.coalesce("clean_trips", F.lit(0)).alias("clean_trips"),
                    F.coalesce("shift_trips", F.lit(0)).cast("long").alias("shift_trips"),
                    F.coalesce("shifts", F.lit(0)).alias("shifts"),
                    F.coalesce(dense, F.lit(True)).alias("ids_dense"),
                    (F.coalesce("clean_trips", F.lit(0)) == F.coalesce("shift_trips", F.lit(0))).alias("balanced"))


def shift_months_present(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Months held by the backfilled shift table, with shifts, trips and the largest id."""
    table = backfill(spark, data_dir, "med", table_path)
    return table.groupBy("metric_month").agg(F.count(F.lit(1)).alias("shifts"),
                                             F.sum("trips_per_shift").cast("long").alias("trips"),
                                             F.max("shift_id").alias("max_shift_id"))


def _month_trip_window(spark, data_dir, month, vehicle):
    """A month's valid trips with the previous trip of the same driver and vehicle."""
    trips = trip_ops.clean_month(read_taxi_trips(spark, data_dir, vehicle), month, vehicle)
    return previous_trip(trips, ["hack", vehicle], ["trip_time_secs"] + TRIP_MEASURES)


def overlapping_trips(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips that begin before the same driver's previous trip in the same vehicle has ended."""
    t = _month_trip_window(spark, data_dir, month, "med")
    return (t.where(F.col("prev_dodt").isNotNull() & (F.col("prev_dodt") > F.col("pudt")))
            .select("hack", "med", "pudt", "dodt", "prev_pudt", "prev_dodt",
                    (elapsed_micros(F.col("pudt"), F.col("prev_dodt")) / F.lit(1_000_000)).cast("long")
                    .alias("overlap_secs")))


def driver_rest_gaps(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Idle minutes between consecutive trips of a driver in one vehicle, bucketed around 4 hours."""
    t = _month_trip_window(spark, data_dir, month, "med")
    idle = elapsed_micros(F.col("prev_dodt"), F.col("pudt")) / F.lit(60_000_000.0)
    bucket = (F.when(idle < 0, "overlap").when(idle < 15, "0-15").when(idle < 60, "15-60")
              .when(idle < 240, "60-240").otherwise("240+"))
    return (t.where(F.col("prev_dodt").isNotNull()).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("gaps")))


def negative_cruise_shifts(spark: SparkSession, data_dir: str,
                           shift_table: str | None = None) -> DataFrame:
    """Shifts whose recorded trip hours exceed their elapsed hours."""
    return (shift_rows(spark, data_dir, "med", shift_table).where(F.col("cruise_hours_per_shift") < 0)
            .select("metric_month", "shift_id", "hack", "med", "trips_per_shift", "total_hours_per_shift",
                    "trip_hours_per_shift", "cruise_hours_per_shift"))


def _vehicle_days_disagree(days: Column) -> Column:
    """Whether no number of vehicle-days gives both ``Vehicles_Per_Day`` and ``Avg_Days_Vehicles_on_Road``.

    Each rounded figure leaves a range of whole numbers: ``n div days = v`` means
    ``v * days <= n < (v + 1) * days``, and ``n / u`` rounds to ``a`` tenths if
    ``u * (2a - 1) <= 20n < u * (2a + 1)``. The figures fit if the ranges meet at 0 or above.
    """
    per_day, vehicles, tenths = (value.cast("decimal(20,0)") for value in (
        F.col("Vehicles_Per_Day"), F.col("Unique_Vehicles"), F.col("Avg_Days_Vehicles_on_Road") * 10))
    known = per_day.isNotNull() & vehicles.isNotNull() & tenths.isNotNull() & days.isNotNull()
    tenths, vehicles = tenths * F.signum(vehicles).cast("int"), F.abs(vehicles)
    low, high = vehicles * (tenths * 2 - 1), vehicles * (tenths * 2 + 1)
    first = F.greatest(per_day * days, F.ceil(low / 20), F.lit(0))
    last = F.least((per_day + 1) * days - 1, F.ceil(high / 20) - 1)
    return known & ~((vehicles > 0) & (first <= last))


def consistency_rules() -> dict[str, Column]:
    """For each rule the condition that a report row breaks; a comparison with NULL breaks nothing."""
    month = F.regexp_extract("Month_Year", r"\A(\d{4}-(0[1-9]|1[0-2]))\z", 1)
    days = F.dayofmonth(F.last_day(F.when(month != "", F.concat(month, F.lit("-01"))).cast("date")))

    def above(column: str, bound: Column) -> Column:
        return F.coalesce(F.col(column) > bound, F.lit(False))

    return {
        "vehicles_per_day": above("Vehicles_Per_Day", F.col("Unique_Vehicles")) | above("Vehicles_Per_Day", F.col("Trips_Per_Day")),
        "vehicle_days": _vehicle_days_disagree(days),
        "days_on_road": above("Avg_Days_Vehicles_on_Road", days) | above("Avg_Days_Drivers_on_Road", days),
        "hours_per_day": above("Avg_Hours_Per_Day_Per_Vehicle", F.lit(24)) | above("Avg_Hours_Per_Day_Per_Driver", F.lit(24)),
        "shared_trips": above("Trips_Per_Day_Shared", F.col("Trips_Per_Day"))}


def broken_rules(report: DataFrame) -> DataFrame:
    """``report`` once for each rule that a row breaks, named in ``rule``."""
    rules = F.array(*[F.when(broken, name) for name, broken in consistency_rules().items()])
    return report.withColumn("rule", F.explode(F.array_compact(rules)))


def indicator_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published report rows whose ratios disagree with their own counts.

    Judges the history and every monthly edition, so that nobody builds on a
    row with figures in the wrong column or a misplaced point.
    """
    history = read_indicator_history(spark, data_dir)
    editions = read_table(spark, data_dir, "indicator_editions")
    rows = (history.select(F.lit("history").alias("source"), F.lit(None).cast("date").alias("edition_date"), "*")
            .unionByName(editions.select(F.lit("editions").alias("source"), "*")))
    return broken_rules(rows).select("source", "edition_date", "Month_Year", "License_Class", "rule")


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All trip tables by name; taxi trips have a ``vehicle`` column."""
    taxi = dict(zip(("med_trips", "shl_trips", "relief_trips"), read_pooled_taxi_trips(spark, data_dir)))
    return taxi | {"fhv_trips": read_fhv_trips(spark, data_dir), "hv_trips": read_hv_trips(spark, data_dir)}


def trip_delivery_gaps(spark: SparkSession, data_dir: str, first: str = "2023-01-01", last: str = "2023-06-30") -> DataFrame:
    """Per feed and day of the period: trips, what is usual, and whether the day is missing or short.

    Usual is the median of the same weekday in the four weeks before. A day with
    less than half of it is ``short``. Taxi trips count on their file's date, for-hire trips on their pickup's.
    """
    counts, start, stop = None, F.lit(first).cast("date"), F.lit(last).cast("date")
    feeds = _feeds(spark, data_dir)
    for name, trips in feeds.items():
        if "file_date" in trips.columns:
            rows = trips.where(F.col("file_date").between(start, stop)).select("file_date")
        else:
            pickup = F.col("pickup_datetime")
            rows = trips.where((pickup >= start.cast("timestamp_ntz")) & (pickup < F.date_add(stop, 1).cast("timestamp_ntz"))
                               ).select(F.to_date(pickup))
        part = rows.toDF("day").groupBy("day").agg(F.count(F.lit(1)).alias("trips")).select(F.lit(name).alias("feed"), "*")
        counts = part if counts is None else counts.unionByName(part)
    calendar = (spark.range(1).select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"))
                .withColumn("day", F.explode(F.sequence(start, stop))))
    by_day = Window.partitionBy("feed").orderBy("day")
    week = F.sort_array(F.array_compact(F.array(*[F.lag("trips", 7 * n).over(by_day) for n in range(1, 5)])))
    middle = F.size("_week") / 2
    usual = (F.get("_week", F.ceil(middle).cast("int") - 1) + F.get("_week", F.floor(middle).cast("int"))) / 2
    return (calendar.join(counts, ["feed", "day"], "left").fillna(0, "trips").withColumn("_week", week)
            .withColumn("usual", usual.cast("double"))
            .select("feed", "day", "trips", "usual", F.when(F.col("trips") == 0, "missing")
                    .when(F.col("trips") < F.col("usual") / 2, "short").otherwise("ok").alias("status")))


def identifier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers, vehicles and bases that are written in several ways, with the most used way.

    Spellings of one identifier differ only in blanks at the ends and in the case
    of a-z. Such values split shifts, inflate distinct counts and lose joins.
    """
    feeds = _feeds(spark, data_dir) | {"bases": read_bases(spark, data_dir)}
    taxi = ("med_trips", "shl_trips", "relief_trips")
    columns = ([("taxi_driver", t, "hack") for t in taxi] + [("taxi_vehicle", t, "vehicle") for t in taxi]
               + [("fhv_driver", "fhv_trips", "tlc_drivers_license_number"), ("fhv_driver", "hv_trips", "tlc_driver_license_num"),
                  ("fhv_vehicle", "fhv_trips", "license_plate"), ("fhv_vehicle", "hv_trips", "license_plate"),
                  ("base", "fhv_trips", "Dispatching_base_num"), ("base", "bases", "LIC_NO")])
    uses = None
    for kind, table, column in columns:
        part = (feeds[table].where(F.col(column).isNotNull()).groupBy(F.lit(kind).alias("kind"), F.col(column).alias("spelling"))
                .agg(F.count(F.lit(1)).alias("uses")))
        uses = part if uses is None else uses.unionByName(part)
    letters = "abcdefghijklmnopqrstuvwxyz"
    spellings = (uses.groupBy("kind", "spelling").agg(F.sum("uses").alias("uses"))
                 .withColumn("_identifier", F.translate(F.trim("spelling"), letters, letters.upper())))
    same = Window.partitionBy("kind", "_identifier")
    return (spellings.withColumns({"_ways": F.count(F.lit(1)).over(same),
                                   "main_spelling": F.min(F.struct(-F.col("uses"), "spelling")).over(same)["spelling"]})
            .where("_ways > 1").select("kind", "spelling", "uses", "main_spelling"))
