"""Reports on vehicles and drivers on the road, across fleets, vehicles and month ends.

Each function takes ``(spark, data_dir)`` and returns a ``DataFrame``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.expressions import MICROS_PER_HOUR, elapsed_hours, elapsed_micros, first_of_month
from cabflow.operators.intervals import held_twice, open_by_hour, rolling_sum
from cabflow.operators.neighbours import previous_row
from cabflow.operators.trips import MAX_TRIP_SECS
from cabflow.plans.fleet_reports import PLACEHOLDER_HACK
from cabflow.plans.shift_jobs import shift_rows
from cabflow.sources.tables import read_fhv_trips, read_hv_trips, read_pooled_taxi_trips

MAX_OPEN_HOURS = 6


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sector, start, end`` of every trip that lasted up to six hours, repeated rows of a table once."""
    hv_end = F.timestamp_add("SECOND", F.col("trip_time"), F.col("pickup_datetime"))
    tables = [("taxi", trips, F.col("pudt"), F.col("dodt")) for trips in read_pooled_taxi_trips(spark, data_dir)]
    tables += [("fhv", read_fhv_trips(spark, data_dir), F.col("pickup_datetime"), F.col("dropoff_datetime")),
               ("hv", read_hv_trips(spark, data_dir).where(F.col("trip_time").between(1, MAX_OPEN_HOURS * 3600)),
                F.col("pickup_datetime"), hv_end)]
    parts = []
    for sector, trips, start, end in tables:
        micros = elapsed_micros(start, end)
        sound = trips.where((micros > 0) & (micros <= MAX_OPEN_HOURS * MICROS_PER_HOUR)).drop("file_date").distinct()
        parts.append(sound.select(F.lit(sector).alias("sector"), start.alias("start"), end.alias("end")))
    return reduce(DataFrame.unionByName, parts)


def concurrent_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and hour the most trips under way at one moment, when that was, and the hours driven.

    Sizes the fleet on the road: ``taxi`` (both fleets and the relief drivers),
    ``fhv`` and ``hv``. Hours in which a trip is under way have a row even if none starts or ends.
    """
    return open_by_hour(trips_under_way(spark, data_dir), "sector").withColumnRenamed("open_hours", "trip_hours")


def driver_rolling_hours(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """Fatigue check: each taxi driver's longest passenger time within any 24 hours, per month.

    A driver's trips count together whatever the fleet or vehicle, and across
    month ends. A trip delivered again adds nothing. ``over_limit`` marks more than ``limit`` hours.
    """
    trips = reduce(DataFrame.unionByName, [
        t.select("hack", "vehicle", "pudt", "dodt", "trip_time_secs") for t in read_pooled_taxi_trips(spark, data_dir)])
    moments = (trips.where(F.col("pudt").isNotNull() & (F.col("hack") != PLACEHOLDER_HACK)
                           & (F.col("trip_time_secs") <= MAX_TRIP_SECS)).distinct()
               .groupBy("hack", "pudt").agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_time_secs").alias("secs")))
    loads = rolling_sum(moments, ["hack"], "pudt", "secs", "load")
    return (loads.groupBy("hack", first_of_month(F.col("pudt")).alias("month"))
            .agg(F.sum("trips").alias("trips"), (F.max("load") / 3600.0).alias("peak_hours"),
                 F.min(F.struct(-F.col("load"), "pudt"))["pudt"].alias("peak_at"))
            .withColumn("over_limit", F.col("peak_hours") > limit))


def drivers_in_two_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences on the road in two vehicles at once, a sign of shared or copied ones, per market and month.

    ``hours`` is the time with trips under way in at least two vehicles, ``first_at``
    its beginning and ``vehicles`` how many were involved. Markets are ``taxi`` and ``for-hire``.
    """
    tables = [("taxi", t.where(F.col("hack") != PLACEHOLDER_HACK), "hack", "vehicle", F.col("pudt"), F.col("dodt"))
              for t in read_pooled_taxi_trips(spark, data_dir)]
    pickup = F.col("pickup_datetime")
    tables += [("for-hire", read_fhv_trips(spark, data_dir), "tlc_drivers_license_number", "license_plate", pickup, F.col("dropoff_datetime")),
               ("for-hire", read_hv_trips(spark, data_dir).where(F.col("trip_time").between(1, MAX_OPEN_HOURS * 3600)),
                "tlc_driver_license_num", "license_plate", pickup, F.timestamp_add("SECOND", F.col("trip_time"), pickup))]
    parts = []
    for market, trips, driver, vehicle, start, end in tables:
        micros = elapsed_micros(start, end)
        parts.append(trips.where((micros > 0) & (micros <= MAX_OPEN_HOURS * MICROS_PER_HOUR)).select(
            F.lit(market).alias("market"), F.col(driver).alias("driver"), F.col(vehicle).alias("vehicle"),
            start.alias("start"), end.alias("end")).where("driver IS NOT NULL AND vehicle IS NOT NULL"))
    return (held_twice(reduce(DataFrame.unionByName, parts), ["market", "driver"], "vehicle")
            .withColumnRenamed("holders", "vehicles"))


def vehicle_handovers(spark: SparkSession, data_dir: str, shift_table: str | None = None) -> DataFrame:
    """Each shift whose yellow vehicle another driver had before: who, until when, and how long it stood idle.

    A vehicle's shifts form one sequence over all months. ``idle_hours`` is
    negative if the shifts overlap and NULL if the earlier one has no known end.
    """
    shifts = shift_rows(spark, data_dir, "med", shift_table).select(
        "metric_month", "shift_id", "med", "hack", "shift_start_time", "shift_end_time")
    before = F.col("previous")
    return (previous_row(shifts, ["med"], "metric_month", ["shift_start_time", "hack", "shift_id"], ["hack", "shift_end_time"])
            .where(before["hack"] != F.col("hack"))
            .select("metric_month", "shift_id", "med", before["hack"].alias("from_hack"), F.col("hack").alias("to_hack"),
                    before["shift_end_time"].alias("from_end"), F.col("shift_start_time").alias("to_start"),
                    elapsed_hours(before["shift_end_time"], F.col("shift_start_time")).alias("idle_hours")))
