"""For-hire reports over the traditional and high-volume trip tables.

Each function takes ``(spark, data_dir)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.expressions import day_of_key, ratio_1dp, ym_of_key
from cabflow.operators import indicators as ind
from cabflow.operators.joins import sized_broadcast
from cabflow.sources.tables import read_bases, read_fhv_trips, read_hv_trips


def base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispatching base and month: trips, distinct drivers and vehicles, and the base's class.

    Trips are aggregated per base first, so a base that dispatches a third of
    all trips is combined on the map side; the class lookup is one row per
    base and joins the aggregated rows.
    """
    fhv = read_fhv_trips(spark, data_dir).where(
        F.col("Dispatching_base_num").isNotNull() & F.col("datetimeid").isNotNull())
    per = fhv.groupBy("Dispatching_base_num", ym_of_key(F.col("datetimeid")).alias("ym")).agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("tlc_drivers_license_number").alias("drivers"),
        F.countDistinct("license_plate").alias("vehicles"))
    bases = read_bases(spark, data_dir)
    classes = (bases.groupBy("LIC_NO")
               .agg(F.countDistinct("lic_class").alias("_k"), F.max("lic_class").alias("_c"))
               .select(F.col("LIC_NO").alias("Dispatching_base_num"),
                       F.when(F.col("_k") == 1, F.col("_c")).alias("lic_class")))
    return (per.join(sized_broadcast(classes, source=bases), on="Dispatching_base_num", how="left")
            .select("Dispatching_base_num", "ym", "lic_class", "trips", "drivers", "vehicles"))


def cross_sector_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: drivers of each sector and drivers and vehicles working in both.

    One chain: every trip becomes a driver row and a plate row, which collapse
    to one row per (month, entity) flagged with the sectors it appeared in,
    then to one row per month.
    """
    def ents(df, driver, in_f):
        sides = F.explode(F.array(F.struct(F.lit("driver").alias("side"), F.col(driver).alias("entity")),
                                  F.struct(F.lit("plate").alias("side"), F.col("license_plate").alias("entity"))))
        return (df.where(F.col("datetimeid").isNotNull())
                .select(ym_of_key(F.col("datetimeid")).alias("ym"), sides.alias("_s"),
                        F.lit(in_f).alias("_f"), F.lit(1 - in_f).alias("_h"))
                .select("ym", "_s.side", "_s.entity", "_f", "_h"))
    rows = (ents(read_fhv_trips(spark, data_dir), "tlc_drivers_license_number", 1)
            .unionByName(ents(read_hv_trips(spark, data_dir), "tlc_driver_license_num", 0)))
    per = rows.groupBy("ym", "side", "entity").agg(F.max("_f").alias("_in_f"), F.max("_h").alias("_in_h"))
    real = F.col("entity").isNotNull()
    both = (F.col("_in_f") == 1) & (F.col("_in_h") == 1)
    drv, plt = real & (F.col("side") == "driver"), real & (F.col("side") == "plate")
    return per.groupBy("ym").agg(
        F.count(F.when(drv & (F.col("_in_f") == 1), 1)).alias("fhv_drivers"),
        F.count(F.when(drv & (F.col("_in_h") == 1), 1)).alias("hv_drivers"),
        F.count(F.when(drv & both, 1)).alias("both_drivers"),
        F.count(F.when(plt & both, 1)).alias("both_vehicles"))


def hv_hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: app trips, active vehicles, active drivers and shared trips."""
    hv = read_hv_trips(spark, data_dir).where(F.col("datetimeid").isNotNull())
    return hv.groupBy("datetimeid").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("license_plate").alias("vehicles"),
        F.countDistinct("tlc_driver_license_num").alias("drivers"), F.count("route_id").alias("shared"))


def hv_shared_ride_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: shared legs, distinct pooled rides, legs per ride and the most legs of one ride."""
    hv = read_hv_trips(spark, data_dir).where(F.col("datetimeid").isNotNull() & F.col("route_id").isNotNull())
    rides = hv.groupBy(ym_of_key(F.col("datetimeid")).alias("ym"), "route_id").agg(
        F.count(F.lit(1)).alias("_legs"))
    return (rides.groupBy("ym").agg(F.sum("_legs").cast("long").alias("legs"), F.count(F.lit(1)).alias("rides"),
                                    F.max("_legs").alias("max_legs"))
            .select("ym", "legs", "rides", (F.col("legs") / F.col("rides")).alias("legs_per_ride"), "max_legs"))


def _labelled_rows(spark, data_dir, start=None, end=None):
    fhv = ind.fhv_report_input(read_fhv_trips(spark, data_dir), read_bases(spark, data_dir), start, end)
    hv = ind.hv_report_input(read_hv_trips(spark, data_dir), start, end)
    return fhv.unionByName(hv)


def class_daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, drivers and vehicles per licence class, both sectors pooled."""
    rows = _labelled_rows(spark, data_dir).withColumn("day", day_of_key(F.col("_hour")))
    counts = ind.activity_counts(rows, ["day", "License_Class"])
    return counts.select("day", "License_Class", F.col("n").cast("long").alias("trips"),
                         F.col("D_driver").cast("long").alias("drivers"),
                         F.col("D_vehicle").cast("long").alias("vehicles"))


def hv_driver_days_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app driver and month: trips, active days, active clock hours and vehicles."""
    hv = read_hv_trips(spark, data_dir).where(
        F.col("datetimeid").isNotNull() & F.col("tlc_driver_license_num").isNotNull())
    rows = hv.select("tlc_driver_license_num", ym_of_key(F.col("datetimeid")).alias("ym"),
                     F.col("datetimeid").alias("_hour"), F.col("tlc_driver_license_num").alias("_driver"),
                     F.col("license_plate").alias("_vehicle"), F.col("pickup_datetime").alias("_pickup"),
                     F.lit(None).cast("long").alias("_minutes"), F.lit(None).cast("long").alias("_secs"),
                     F.lit(None).cast("string").alias("_route"))
    c = ind.activity_counts(rows, ["tlc_driver_license_num", "ym"])
    return c.select("tlc_driver_license_num", "ym", F.col("n").cast("long").alias("trips"),
                    F.col("DD_driver").cast("long").alias("days"), F.col("DH_driver").cast("long").alias("hours"),
                    (F.col("DH_driver") / F.col("DD_driver")).alias("hours_per_day"),
                    F.col("D_vehicle").cast("long").alias("vehicles"))


def hv_trip_minutes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average app-trip minutes by hour of day and month, rounded as in the report."""
    hv = read_hv_trips(spark, data_dir).where(
        F.col("datetimeid").isNotNull() & (F.col("trip_time") < ind.MAX_HV_SECS))
    per = hv.groupBy(ym_of_key(F.col("datetimeid")).alias("ym"), F.pmod(F.col("datetimeid"), F.lit(100))
                     .cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("trips"),
                                                     F.sum("trip_time").alias("_secs"))
    return per.select("ym", "hour", "trips", ratio_1dp(F.col("_secs"), F.lit(60) * F.col("trips")).alias("avg_minutes"))
