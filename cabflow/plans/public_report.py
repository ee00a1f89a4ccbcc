"""The one monthly report that is published: both taxi fleets and the for-hire classes together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.expressions import days_in_month, int_div, ratio_1dp
from cabflow.plans.fleet_reports import fleet_activity, fleet_measures
from cabflow.plans.indicator_jobs import DEFAULT_AS_OF, indicator_refresh
from cabflow.schemas import INDICATOR_COLUMNS, INDICATOR_KEY, INDICATOR_SCHEMA
from cabflow.session import materialize
from cabflow.sinks.catalog import publish_edition
from cabflow.sinks.tables import assert_key

FLEET_CLASSES = {"med": "Yellow", "shl": "Green"}


def taxi_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of both taxi fleets for every month of their trips.

    How trips were paid or shared isn't recorded, so those columns are NULL.
    """
    measures = fleet_measures()
    label = F.coalesce(*[F.when(F.col("fleet") == fleet, name) for fleet, name in FLEET_CLASSES.items()])
    values = {
        "Month_Year": F.date_format("month", "yyyy-MM"), "License_Class": label,
        "Trips_Per_Day": measures["trips_per_day"],
        "Farebox_Per_Day": F.call_function("div", F.col("cents"), F.lit(100) * days_in_month(F.col("month"))),
        "Unique_Drivers": measures["drivers"], "Unique_Vehicles": measures["vehicles"],
        "Vehicles_Per_Day": measures["vehicles_per_day"],
        "Avg_Days_Vehicles_on_Road": measures["days_vehicles_on_road"],
        "Avg_Hours_Per_Day_Per_Vehicle": measures["hours_per_day_per_vehicle"],
        "Avg_Days_Drivers_on_Road": measures["days_drivers_on_road"],
        "Avg_Hours_Per_Day_Per_Driver": measures["hours_per_day_per_driver"],
        "Avg_Minutes_Per_Trip": ratio_1dp(F.col("secs"), F.lit(60) * F.col("n"))}
    return fleet_activity(spark, data_dir).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INDICATOR_SCHEMA])


def publish_report(parts: list[DataFrame], table: str) -> DataFrame:
    """Publish the rows of all ``parts`` as the new edition of the catalog table ``table``.

    Raises ``KeyViolation`` and publishes nothing if a month and class is NULL or
    comes twice. Readers see the old edition until the new one is complete.
    """
    rows = parts[0].select(*INDICATOR_COLUMNS)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*INDICATOR_COLUMNS))
    rows = materialize(rows, "public_report_rows")
    assert_key(rows, INDICATOR_KEY, "public report")
    return publish_edition(rows, table)


def public_monthly_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          table: str = "public_monthly_report") -> DataFrame:
    """The published report after a refresh for ``as_of``: every for-hire row, and the taxi fleets' months."""
    return publish_report([indicator_refresh(spark, data_dir, as_of), taxi_report_rows(spark, data_dir)], table)
