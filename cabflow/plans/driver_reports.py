"""Reports that follow for-hire drivers over the months, through both sectors.

Each function takes ``(spark, data_dir)`` and returns a ``DataFrame``. A licence
is one driver wherever it appears, compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.expressions import day_of_key, ym_of_key
from cabflow.session import materialize
from cabflow.sources.tables import read_fhv_trips, read_hv_trips


def driver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``driver, day, fhv, hv``: trips of each sector on each day (``yyyyMMdd``) a driver worked."""
    feeds = [(read_fhv_trips(spark, data_dir), "tlc_drivers_license_number", 1),
             (read_hv_trips(spark, data_dir), "tlc_driver_license_num", 0)]
    fhv, hv = (trips.select(F.col(driver).alias("driver"), "datetimeid", F.lit(in_fhv).alias("_f")) for trips, driver, in_fhv in feeds)
    return (fhv.unionByName(hv).where("driver IS NOT NULL AND datetimeid IS NOT NULL")
            .groupBy("driver", day_of_key(F.col("datetimeid")).alias("day"))
            .agg(F.sum("_f").alias("fhv"), F.sum(1 - F.col("_f")).alias("hv")))


def driver_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many drivers of each starting month still work in every later one, and in which sector.

    ``cohort`` is a driver's first month, ``drivers`` its size. The grid is
    complete: months in which none of a cohort works are there with 0.
    """
    first = F.min("ym").over(Window.partitionBy("driver"))
    worked = (driver_days(spark, data_dir).groupBy("driver", ym_of_key(F.col("day") * 100).alias("ym"))
              .agg((F.sum("fhv") > 0).alias("_fhv"), (F.sum("hv") > 0).alias("_hv")).withColumn("cohort", first))

    def count(condition):
        return F.count(F.when(condition, 1))

    counts = materialize(worked.groupBy("cohort", "ym").agg(
        F.count(F.lit(1)).alias("active"), count(~F.col("_hv")).alias("fhv_only"), count(~F.col("_fhv")).alias("hv_only"),
        count(F.col("_fhv") & F.col("_hv")).alias("both")), "cohort_counts")
    # One row per cohort and month: few enough for a single window.
    months = F.collect_set("ym").over(Window.partitionBy())
    grid = (counts.withColumn("_months", months).where("ym = cohort")
            .select("cohort", F.col("active").alias("drivers"), F.explode(F.filter("_months", lambda m: m >= F.col("cohort"))).alias("ym")))
    full = grid.join(counts, ["cohort", "ym"], "left").fillna(0)
    return full.select("cohort", "ym", "drivers", "active", "fhv_only", "hv_only", "both",
                       (F.col("active") / F.col("drivers")).alias("retention"))


CHURN_FEATURES = ["works", "log_trips", "log_trips_before", "days", "last_day", "months_idle", "share_worked", "share_hv"]


def driver_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver and month from the first one worked to the last month of the feeds, with what is known by its end.

    ``month`` counts months since year 0; ``stays`` says whether the driver
    works in the next month, NULL in the last one.
    """
    day = F.col("day")
    month = F.floor(day / 10000) * 12 + F.floor(day / 100) % 100 - 1
    months = materialize(
        driver_days(spark, data_dir).groupBy("driver", month.cast("int").alias("month"))
        .agg(F.sum(F.col("fhv") + F.col("hv")).alias("trips"), F.sum("hv").alias("hv"), F.count(F.lit(1)).alias("days"),
             F.max(day % 100).alias("last_day")), "driver_months")
    last = F.lit(months.agg(F.max("month")).first()[0])
    grid = months.groupBy("driver").agg(F.min("month").alias("_first")).select(
        "driver", F.explode(F.sequence("_first", last)).alias("month"))
    by_month = Window.partitionBy("driver").orderBy("month")
    works = F.col("trips") > 0
    return grid.join(months, ["driver", "month"], "left").fillna(0).select(
        "driver", "month", works.cast("int").alias("works"), F.log1p("trips").alias("log_trips"),
        F.log1p(F.lag("trips", 1, 0).over(by_month)).alias("log_trips_before"), "days", "last_day",
        (F.col("month") - F.max(F.when(works, F.col("month"))).over(by_month)).alias("months_idle"),
        F.avg(works.cast("int")).over(by_month).alias("share_worked"),
        (F.sum("hv").over(by_month) / F.sum("trips").over(by_month)).alias("share_hv"),
        (F.lead("trips").over(by_month) > 0).cast("int").alias("stays"))


def leaving(intercept: float, coefficients: Sequence[float]) -> Column:
    """Probability of not staying under a fitted logistic model, as a plain expression over ``CHURN_FEATURES``."""
    return 1 / (1 + F.exp(sum((F.col(c) * float(k) for c, k in zip(CHURN_FEATURES, coefficients, strict=True)), F.lit(float(intercept)))))


def driver_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each for-hire driver is not to work next month, learned from earlier months.

    The feeds' last month is held out: the model learns from all months whose
    next one came before it, and is measured on who worked in it. Returns the
    predictions for that month and the coming one: ``driver``, ``month``
    (first day), ``leaves`` (probability), ``works`` (what happened, NULL for the
    coming month), ``accuracy`` on the held-out month and, to compare,
    ``accuracy_unchanged`` of the guess that everybody does as the month before.
    It needs three months of trips.
    """
    known = materialize(driver_months(spark, data_dir), "churn_features")
    last = known.agg(F.max("month")).first()[0]
    train = known.where(F.col("month") < (last or 0) - 1)
    if train.isEmpty():
        raise ValueError("the churn model needs trips of three months")
    model = Pipeline(stages=[VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="stays", regParam=0.001)]).fit(train).stages[-1]
    scored = materialize(known.where(F.col("month") >= last - 1).select(
        "driver", (F.col("month") + 1).alias("_next"), leaving(model.intercept, model.coefficients).alias("leaves"), "stays",
        F.col("works").alias("_before")), "churn_scores")
    right = scored.where("stays IS NOT NULL").agg(
        F.avg(((F.col("leaves") < 0.5).cast("int") == F.col("stays")).cast("int")),
        F.avg((F.col("_before") == F.col("stays")).cast("int"))).first()
    return scored.select(
        "driver", F.make_date(F.floor(F.col("_next") / 12).cast("int"), F.col("_next") % 12 + 1, F.lit(1)).alias("month"),
        "leaves", (F.col("stays") == 1).alias("works"), F.lit(right[0]).alias("accuracy"), F.lit(right[1]).alias("accuracy_unchanged"))
