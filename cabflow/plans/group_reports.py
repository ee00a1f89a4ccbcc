"""Connected groups of drivers and vehicles, linked by the trips they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.graph import bipartite_groups
from cabflow.plans.fleet_reports import PLACEHOLDER_HACK
from cabflow.sources.tables import read_fhv_trips, read_hv_trips, read_taxi_trips


def driver_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow vehicles grouped into fleets linked through the drivers who drove them.

    The placeholder driver is left out: it stands for unread cards, not a
    person, and would join most vehicles into one group.
    """
    trips = read_taxi_trips(spark, data_dir, "med").where(F.col("hack") != PLACEHOLDER_HACK)
    pairs = trips.select(F.col("med").alias("vehicle"), "hack")
    g = bipartite_groups(pairs, "vehicle", "hack")
    return g.where(F.col("kind") == "left").select(
        F.col("id").alias("med"), F.col("min_left").alias("group_id"),
        F.col("n_left").alias("group_vehicles"), F.col("n_right").alias("group_drivers"))


def fhv_driver_plate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire drivers and plates of both sectors grouped by the trips linking them."""
    pairs = (read_fhv_trips(spark, data_dir).select(F.col("tlc_drivers_license_number").alias("driver"),
                                                      "license_plate")
             .unionByName(read_hv_trips(spark, data_dir).select(F.col("tlc_driver_license_num").alias("driver"),
                                                                  "license_plate")))
    g = bipartite_groups(pairs, "driver", "license_plate")
    return g.where(F.col("kind") == "left").select(
        F.col("id").alias("driver"), F.col("min_left").alias("group_id"),
        F.col("n_left").alias("group_drivers"), F.col("n_right").alias("group_plates"))
