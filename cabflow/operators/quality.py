"""Data-quality checks on trip rows: rejections, misfiled and late rows, repeats, mismatches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.expressions import elapsed_micros, hour_key_of, minute_boundaries, ym_of_key
from cabflow.operators.indicators import EXCLUDED_CLASSES, MAX_FHV_MINUTES, MAX_HV_SECS
from cabflow.operators.joins import sized_broadcast


def count_by(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def fhv_rejection_reason(fhv: DataFrame, bases: DataFrame) -> DataFrame:
    """Each traditional trip with the first indicator rule it fails, or ``'kept'``.

    Base status is looked up once per distinct base: ``listed`` if any base
    row has the licence number, ``usable`` if any of those rows has a class
    the report keeps. The lookup is a small dimension, broadcast after a size
    check, and never multiplies trips.
    """
    status = (bases.groupBy("LIC_NO").agg(
        F.max(F.when(F.col("lic_class").isNotNull() & ~F.col("lic_class").isin(EXCLUDED_CLASSES), 1)
              .otherwise(0)).alias("_usable"))
              .withColumn("_listed", F.lit(1)))
    j = fhv.join(sized_broadcast(status, source=bases), fhv["Dispatching_base_num"] == status["LIC_NO"], "left")
    minutes = minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    reason = (F.when(F.col("datetimeid").isNull(), "no_hour_key")
              .when(F.col("tlc_drivers_license_number").isNull(), "no_driver")
              .when(F.col("Dispatching_base_num").isNull(), "no_base")
              .when(F.col("_listed").isNull(), "unlisted_base")
              .when(F.col("_usable") == 0, "class_excluded")
              .when(F.col("dropoff_datetime").isNull() | (minutes >= MAX_FHV_MINUTES), "too_long")
              .otherwise("kept"))
    return j.select(*fhv.columns, reason.alias("reason"))


def hv_rejection_reason() -> Column:
    """First indicator rule a high-volume trip fails, or ``'kept'``."""
    return (F.when(F.col("datetimeid").isNull(), "no_hour_key")
            .when(F.col("tlc_driver_license_num").isNull(), "no_driver")
            .when(F.col("trip_time").isNull() | (F.col("trip_time") >= MAX_HV_SECS), "too_long")
            .otherwise("kept"))


def hour_key_mismatches(df: DataFrame, feed: str) -> DataFrame:
    """Rows and mismatched hour keys per feed and month of the hour key."""
    mism = F.col("datetimeid").isNotNull() & (F.col("datetimeid") != hour_key_of(F.col("pickup_datetime")))
    return (df.where(F.col("datetimeid").isNotNull())
            .groupBy(F.lit(feed).alias("feed"), ym_of_key(F.col("datetimeid")).alias("ym"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(mism, 1)).alias("mismatched")))


def repeated_rows(df: DataFrame, table_name: str, day: Column) -> DataFrame:
    """Per day: distinct rows occurring more than once and the extra copies.

    Grouping by every column treats NULL as equal to NULL, as the check needs.
    """
    cols = df.columns
    copies = df.withColumn("_day", day).groupBy("_day", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.where(F.col("_copies") > 1)
            .groupBy(F.lit(table_name).alias("table_name"), F.col("_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col("_copies") - 1).cast("long").alias("extra_rows")))


def duration_mismatches(trips: DataFrame, vehicle: str = "med", tolerance_secs: int = 60) -> DataFrame:
    """Trips whose recorded duration differs from their timestamps by more than ``tolerance_secs``."""
    elapsed = (elapsed_micros(F.col("pudt"), F.col("dodt")) / F.lit(1_000_000)).cast("long")
    return (trips.where(F.col("pudt").isNotNull() & F.col("dodt").isNotNull() & F.col("trip_time_secs").isNotNull())
            .select("hack", vehicle, "file_date", "pudt", "dodt", "trip_time_secs", elapsed.alias("elapsed"))
            .withColumn("diff", F.col("trip_time_secs") - F.col("elapsed"))
            .where(F.abs(F.col("diff")) > tolerance_secs))
