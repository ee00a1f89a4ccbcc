"""Fleet reports over the taxi trip tables and the shift table.

Shift-based reports read the shifts of every month (the backfill's rows),
computed by the chunked shift plan. Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.expressions import (days_in_month, first_of_month, hour_key_of, int_div,
                                           ratio_1dp)
from cabflow.operators.indicators import activity_counts
from cabflow.operators.shifts import shift_metrics
from cabflow.operators.trips import clean_all_months
from cabflow.plans.shift_jobs import shift_rows
from cabflow.schemas import relief_trip_schema, taxi_trip_schema
from cabflow.session import materialize
from cabflow.sources.tables import read_table, read_taxi_trips

FLEETS = ("med", "shl")
# Driver id written when the licence card could not be read.
PLACEHOLDER_HACK = "0000000"


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def taxi_trip_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both taxi fleets' trip files as one table aligned by column name, with the fleet named."""
    cols = [f.name for f in taxi_trip_schema("vehicle").fields]
    parts = [read_taxi_trips(spark, data_dir, v).withColumnRenamed(v, "vehicle")
             .withColumn("fleet", F.lit(v)).select("fleet", *cols) for v in FLEETS]
    return _union(parts)


def shift_metrics_multi_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shifts of both fleets for every month, each fleet's own and relief drivers' trips together.

    Shifts never span two fleets. ``both_fleets`` marks drivers who have shifts
    in both in that month; it is false for the placeholder of unread cards.
    """
    relief = read_table(spark, data_dir, "relief_trips", relief_trip_schema())
    parts = []
    for v in FLEETS:
        trips = read_taxi_trips(spark, data_dir, v)
        trips = trips.unionByName(relief.where(F.col("fleet") == v).withColumnRenamed("vehicle", v).select(trips.columns))
        shifts = shift_metrics(clean_all_months(trips, v), v)
        parts.append(shifts.withColumnRenamed(v, "vehicle").select(F.lit(v).alias("fleet"), *[
            "vehicle" if c == v else c for c in shifts.columns]))
    shifts = materialize(_union(parts), "fleet_shifts")
    both = (shifts.where(F.col("hack") != PLACEHOLDER_HACK).groupBy("hack", "metric_month")
            .agg((F.min("fleet") != F.max("fleet")).alias("_both")).where("_both"))
    return (shifts.join(both, ["hack", "metric_month"], "left")
            .select(*shifts.columns, F.coalesce("_both", F.lit(False)).alias("both_fleets")))


def driver_monthly_summary(spark: SparkSession, data_dir: str,
                           shift_table: str | None = None) -> DataFrame:
    """Per driver and month: shifts, trips, vehicles, hours and takings."""
    s = shift_rows(spark, data_dir, "med", shift_table)
    return s.groupBy("hack", "metric_month").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("trips_per_shift").cast("long").alias("trips"),
        F.countDistinct("med").alias("vehicles"),
        F.coalesce(F.sum("total_hours_per_shift"), F.lit(0.0)).alias("total_hours"),
        F.coalesce(F.sum("trip_hours_per_shift"), F.lit(0.0)).alias("trip_hours"),
        F.sum("fare_per_shift").alias("fare"),
        F.sum("total_amount_per_shift").alias("total_amount"))


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet, vehicle and pickup day: trips, drivers and hours with a passenger."""
    def one(v):
        t = read_taxi_trips(spark, data_dir, v)
        t = t.where(F.col("pudt").isNotNull() & F.col("trip_time_secs").isNotNull()
                    & (F.col("trip_time_secs") <= 21600) & F.col(v).isNotNull())
        return t.groupBy(F.lit(v).alias("fleet"), F.col(v).alias("vehicle"), F.to_date("pudt").alias("day")).agg(
            F.count(F.lit(1)).alias("trips"), F.countDistinct("hack").alias("drivers"),
            (F.sum("trip_time_secs") / F.lit(3600.0)).alias("trip_hours"),
            F.min("pudt").alias("first_pickup"), F.max("pudt").alias("last_pickup"))
    return _union([one(v) for v in FLEETS])


def shift_length_histogram(spark: SparkSession, data_dir: str,
                           shift_table: str | None = None) -> DataFrame:
    """Shifts per month in whole-hour length buckets (-1 below 0, 12 for 12 and more)."""
    s = shift_rows(spark, data_dir, "med", shift_table).where(F.col("total_hours_per_shift").isNotNull())
    bucket = F.least(F.greatest(F.floor("total_hours_per_shift"), F.lit(-1)), F.lit(12)).cast("int")
    counts = s.groupBy("metric_month", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("shifts"))
    return counts.withColumn("share", F.col("shifts") / F.sum("shifts").over(Window.partitionBy("metric_month")))


def shift_start_profile(spark: SparkSession, data_dir: str,
                        shift_table: str | None = None) -> DataFrame:
    """Shifts by weekday and start hour across all months, with average takings and trips."""
    s = shift_rows(spark, data_dir, "med", shift_table)
    return s.groupBy("metric_weekday", F.hour("shift_start_time").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("shifts"), F.avg("total_amount_per_shift").alias("avg_total_amount"),
        F.avg("trips_per_shift").alias("avg_trips"))


def earnings_per_hour_by_shift_type(spark: SparkSession, data_dir: str,
                                    shift_table: str | None = None) -> DataFrame:
    """Takings per shift hour for morning and afternoon shifts, per month."""
    s = shift_rows(spark, data_dir, "med", shift_table).where(F.col("total_hours_per_shift") > 0)
    return (s.groupBy("metric_month", "shift_type").agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("total_hours_per_shift").alias("hours"),
        F.sum("total_amount_per_shift").alias("takings"))
        .withColumn("per_hour", F.col("takings") / F.col("hours")))


def top_drivers_by_takings(spark: SparkSession, data_dir: str, k: int = 10,
                           shift_table: str | None = None) -> DataFrame:
    """The ``k`` drivers with the largest monthly takings per month, ties sharing a rank.

    Ranking runs over one row per driver and month, partitioned by month.
    Amounts add up as decimals, so equal takings tie in whatever order they came.
    """
    s = shift_rows(spark, data_dir, "med", shift_table).where(F.col("hack") != PLACEHOLDER_HACK)
    per = s.groupBy("metric_month", "hack").agg(F.sum(F.col("total_amount_per_shift").cast("decimal(20,4)"))
                                                .alias("takings"), F.count(F.lit(1)).alias("shifts"))
    w = Window.partitionBy("metric_month").orderBy(F.col("takings").desc())
    return (per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("metric_month", "hack", F.col("rank").cast("int"), F.col("takings").cast("double"), "shifts"))


def vehicle_shared_drivers(spark: SparkSession, data_dir: str,
                           shift_table: str | None = None) -> DataFrame:
    """Vehicles driven by more than one driver in a month, with the top driver's share of shifts."""
    s = shift_rows(spark, data_dir, "med", shift_table)
    per = s.groupBy("med", "metric_month", "hack").agg(F.count(F.lit(1)).alias("_n"))
    return (per.groupBy("med", "metric_month").agg(
        F.count(F.lit(1)).alias("drivers"), F.sum("_n").alias("shifts"), F.max("_n").alias("_top"))
        .where(F.col("drivers") >= 2)
        .select("med", "metric_month", "drivers", F.col("shifts").cast("long"),
                (F.col("_top") / F.col("shifts")).alias("top_share")))


def shift_daily_fleet_summary(spark: SparkSession, data_dir: str,
                              shift_table: str | None = None) -> DataFrame:
    """Per start day: shifts, drivers, vehicles, trips, takings and the morning share."""
    s = shift_rows(spark, data_dir, "med", shift_table)
    return (s.groupBy(F.to_date("shift_start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("shifts"), F.countDistinct("hack").alias("drivers"),
        F.countDistinct("med").alias("vehicles"), F.sum("trips_per_shift").cast("long").alias("trips"),
        F.sum("total_amount_per_shift").alias("takings"),
        F.count(F.when(F.col("shift_type") == "AM", 1)).alias("_am"))
        .withColumn("am_share", F.col("_am") / F.col("shifts")).drop("_am"))


# Parts of a taxi fare that make up the farebox; tips are the driver's.
FAREBOX_PARTS = ("fare", "surcharge", "mtaTax", "tolls", "improveSurch", "ehailFee")


def fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``activity_counts`` of both taxi fleets per ``fleet`` and ``month``, with seconds driven and farebox cents."""
    cents = sum((F.coalesce(F.col(c).try_cast("decimal(20,2)"), F.lit(0)) for c in FAREBOX_PARTS), F.lit(0)) * 100

    def rows(v):
        t = read_taxi_trips(spark, data_dir, v)
        t = t.where(F.col("pudt").isNotNull() & F.col("trip_time_secs").isNotNull()
                    & (F.col("trip_time_secs") <= 21600) & F.col("hack").isNotNull())
        return t.select(F.lit(v).alias("fleet"), first_of_month(F.col("pudt")).alias("month"),
                        hour_key_of(F.col("pudt")).alias("_hour"), F.col("hack").alias("_driver"),
                        F.col(v).alias("_vehicle"), F.col("pudt").alias("_pickup"),
                        F.col("trip_time_secs").alias("_secs"), cents.cast("decimal(20,0)").alias("_cents"),
                        F.lit(None).cast("string").alias("_route"))
    return activity_counts(_union([rows(v) for v in FLEETS]), ["fleet", "month"], ["secs", "cents"])


def fleet_measures() -> dict[str, Column]:
    """The monthly indicator measures of ``fleet_activity`` rows."""
    days = days_in_month(F.col("month"))
    return {"trips_per_day": int_div(F.col("n"), days),
            "drivers": F.col("D_driver").cast("long"), "vehicles": F.col("D_vehicle").cast("long"),
            "vehicles_per_day": int_div(F.col("DD_vehicle"), days),
            "days_vehicles_on_road": ratio_1dp(F.col("DD_vehicle"), F.col("D_vehicle")),
            "hours_per_day_per_vehicle": ratio_1dp(F.col("DH_vehicle"), F.col("DD_vehicle")),
            "days_drivers_on_road": ratio_1dp(F.col("DD_driver"), F.col("D_driver")),
            "hours_per_day_per_driver": ratio_1dp(F.col("DH_driver"), F.col("DD_driver"))}


def fleet_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly indicator measures applied to the yellow and green taxi fleets."""
    return fleet_activity(spark, data_dir).select(
        "fleet", "month", *[measure.alias(name) for name, measure in fleet_measures().items()])


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average tip as a share of fare by pickup hour and fleet."""
    def one(v):
        t = read_taxi_trips(spark, data_dir, v)
        t = t.where(F.col("pudt").isNotNull() & F.col("tip").isNotNull() & (F.col("fare") > 0))
        return t.groupBy(F.lit(v).alias("fleet"), F.hour("pudt").alias("hour")).agg(
            F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("tip") > 0, 1)).alias("tipped"),
            (F.sum("tip") / F.sum("fare")).alias("tip_rate"))
    return _union([one(v) for v in FLEETS])
