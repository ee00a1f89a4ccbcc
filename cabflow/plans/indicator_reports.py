"""Series of published indicators: the dashboard feed and how much editions revise each other.

Both turn the report's figure columns into rows of ``measure`` and ``value`` and
follow a licence class through its renaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.plans.indicator_jobs import DEFAULT_AS_OF
from cabflow.plans.public_report import public_monthly_report
from cabflow.schemas import INDICATOR_COLUMNS, INDICATOR_KEY
from cabflow.sinks.catalog import publish_edition
from cabflow.sources.tables import read_table

MEASURES = [c for c in INDICATOR_COLUMNS if c not in INDICATOR_KEY]
# Classes that were renamed to this prefix and their old name.
PREFIX = "FHV - "
RENAMED = ["High Volume", "Black Car", "Livery", "Lux Limo"]


def _month(label: Column) -> Column:
    """The first day of a ``yyyy-MM`` label, NULL if it names no month."""
    known = F.regexp_extract(label, r"\A\d{4}-(0[1-9]|1[0-2])\z", 0)
    return F.when(known != "", F.concat(known, F.lit("-01"))).cast("date")


def _figures() -> Column:
    return F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(20,1)").alias("value")) for m in MEASURES]))


def _one_name(rows: DataFrame, name: Column, *keys: str) -> DataFrame:
    """``rows`` with their class under ``name``; of rows that share it and ``keys`` the one already labelled so."""
    under = Window.partitionBy("_class", *keys).orderBy(F.col("License_Class").startswith(PREFIX).desc())
    return rows.withColumn("_class", name).withColumn("_place", F.row_number().over(under)).where("_place = 1").drop("_place")


def dashboard_series(report: DataFrame) -> DataFrame:
    """Every figure of ``report`` as an unbroken monthly series per class, with its change from a year ago.

    Renamed classes continue under their new name. A month without a row has
    NULL figures; rows whose month has no valid label are left out.
    """
    label = F.col("License_Class")
    rows = _one_name(report.withColumn("_month", _month(F.col("Month_Year"))).where("_month IS NOT NULL"),
                     F.when(label.isin(RENAMED), F.concat(F.lit(PREFIX), label)).otherwise(label), "_month")
    months = rows.groupBy("_class").agg(F.explode(F.sequence(F.min("_month"), F.max("_month"), F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    by_month = Window.partitionBy("License_Class", "measure").orderBy("Month_Year")
    return (months.join(rows, ["_class", "_month"], "left")
            .select(F.date_format("_month", "yyyy-MM").alias("Month_Year"), F.col("_class").alias("License_Class"), _figures().alias("_f"))
            .select("Month_Year", "License_Class", "_f.measure", "_f.value")
            .withColumn("year_ago", F.lag("value", 12).over(by_month))
            .withColumn("change", F.when(F.col("year_ago") != 0, (F.col("value") - F.col("year_ago")).cast("double")
                                         / F.col("year_ago").cast("double"))))


def indicator_dashboard_feed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             table: str = "indicator_dashboard_feed") -> DataFrame:
    """The table behind the dashboards, from the published report; replaced whole by each run."""
    return publish_edition(dashboard_series(public_monthly_report(spark, data_dir, as_of)), table)


def revision_profile(editions: DataFrame) -> DataFrame:
    """How much figures still change with the age of their edition, per class and measure.

    Each edition's figure is compared with the latest earlier edition that has
    the month and class. ``age`` is the later edition's distance from the month
    in calendar months. Comparisons with NULL or from 0 don't count.
    """
    label, month, edition = F.col("License_Class"), F.col("_month"), F.col("edition_date")
    rows = _one_name(editions.withColumn("_month", _month(F.col("Month_Year"))).where("_month IS NOT NULL"),
                     F.when(label.startswith(PREFIX), F.substring(label, len(PREFIX) + 1, 1 << 30)).otherwise(label), "edition_date", "_month")
    age = (F.year(edition) - F.year(month)) * 12 + F.month(edition) - F.month(month)
    before = Window.partitionBy("class", "_month", "measure").orderBy("edition_date")
    change = (F.abs(F.col("value") - F.col("_earlier")).cast("double") / F.abs("_earlier").cast("double"))
    return (rows.select(F.col("_class").alias("class"), "_month", "edition_date", age.cast("int").alias("age"), _figures().alias("_f"))
            .select("class", "_month", "edition_date", "age", "_f.*").withColumn("_earlier", F.lag("value").over(before))
            .where("value IS NOT NULL AND _earlier != 0").withColumn("_change", change)
            .groupBy("class", "measure", "age")
            .agg(F.count(F.lit(1)).alias("compared"), F.count(F.when(F.col("_change") > 0, 1)).alias("revised"),
                 F.median("_change").alias("median_change"), F.max("_change").alias("largest_change")))


def indicator_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the lookback: how much the published figures changed one, two and three months after their first edition."""
    return revision_profile(read_table(spark, data_dir, "indicator_editions"))
