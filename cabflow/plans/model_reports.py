"""Models over trips, shifts and the report history.

Everything is fitted with Spark: closed-form least squares from aggregates,
percentile sketches for robust scores, and Spark ML estimators (linear
regression, k-means) for the learned models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.expressions import MICROS_PER_HOUR, elapsed_micros
from cabflow.operators import trips as trip_ops
from cabflow.operators.models import grouped_least_squares, robust_scores, signed_log
from cabflow.operators.shifts import trips_with_shift_totals
from cabflow.plans import indicator_jobs
from cabflow.plans.fleet_reports import PLACEHOLDER_HACK
from cabflow.plans.shift_jobs import shift_rows
from cabflow.session import materialize
from cabflow.sources.tables import read_indicator_history, read_taxi_trips

# Published class labels used before 2022 and the labels that replaced them.
LEGACY_LABELS = {"Black Car": "FHV - Black Car", "Livery": "FHV - Livery", "Lux Limo": "FHV - Lux Limo",
                 "High Volume": "FHV - High Volume"}


def tip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour, the least-squares line of tip against fare over tipped trips."""
    t = read_taxi_trips(spark, data_dir, "med").where(
        F.col("pudt").isNotNull() & F.col("tip").isNotNull() & F.col("fare").isNotNull()
        & (F.col("fare") > 0) & (F.col("tip") > 0))
    return grouped_least_squares(t.withColumn("hour", F.hour("pudt")), ["hour"], "fare", "tip")


def shift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per yellow shift with its takings and what is known early in the shift.

    Features: start hour (as a point on the clock), weekend flag, takings and
    count of the trips in the shift's first hour, and the vehicle's average
    takings per shift in the previous month (``has_history`` marks whether
    there was one).
    """
    trips = trip_ops.clean_all_months(read_taxi_trips(spark, data_dir, "med"), "med")
    tagged = trips_with_shift_totals(trips, "med", ["shift_start_time"])
    early = elapsed_micros(F.col("shift_start_time"), F.col("pudt")) < F.lit(MICROS_PER_HOUR)
    shifts = tagged.groupBy(F.col(trip_ops.RUN_MONTH).alias("metric_month"), "shift_id", "hack", "med").agg(
        F.min("pudt").alias("start"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("takings"),
        F.coalesce(F.sum(F.when(early, F.col("total_amount"))), F.lit(0.0)).alias("early_takings"),
        F.count(F.when(early, 1)).alias("early_trips"))
    per_vehicle = (shifts.groupBy("med", "metric_month").agg(F.avg("takings").alias("prev_avg"))
                   .withColumn("metric_month", F.add_months("metric_month", 1)))
    hour = F.hour("start") + F.minute("start") / F.lit(60.0)
    angle = hour * F.lit(2 * 3.141592653589793 / 24)
    return (shifts.join(per_vehicle, on=["med", "metric_month"], how="left")
            .select("metric_month", "shift_id", "hack", "med", "takings",
                    F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
                    F.dayofweek("start").isin(1, 7).cast("double").alias("weekend"),
                    "early_takings", F.col("early_trips").cast("double").alias("early_trips"),
                    F.coalesce("prev_avg", F.lit(0.0)).alias("vehicle_prev_avg"),
                    F.col("prev_avg").isNotNull().cast("double").alias("has_history")))


SHIFT_FEATURES = ["hour_sin", "hour_cos", "weekend", "early_takings", "early_trips", "vehicle_prev_avg",
                  "has_history"]


def shift_takings_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted takings of each shift of the latest month, learned from the months before it.

    A linear regression on the shift features is fitted on every month but
    the last and applied to the last, so the output is an honest held-out
    prediction: metric_month, shift_id, hack, med, takings and predicted.
    """
    feats = materialize(shift_features(spark, data_dir), "shift_features")
    last = feats.agg(F.max("metric_month")).first()[0]
    train, test = feats.where(F.col("metric_month") < F.lit(last)), feats.where(F.col("metric_month") == F.lit(last))
    model = Pipeline(stages=[VectorAssembler(inputCols=SHIFT_FEATURES, outputCol="features"),
                             LinearRegression(featuresCol="features", labelCol="takings", regParam=0.01)]).fit(train)
    return model.transform(test).select("metric_month", "shift_id", "hack", "med", "takings",
                                        F.col("prediction").alias("predicted"))


def trip_duration_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Score every trip of both fleets against trips of the same fleet and pickup hour.

    Duration, distance and fare are compared on a log scale by robust
    z-score; ``score`` is the largest of the three and ``is_anomaly`` flags
    scores above ``threshold``.
    """
    parts = []
    for v in ("med", "shl"):
        t = read_taxi_trips(spark, data_dir, v).where(F.col("pudt").isNotNull())
        parts.append(t.select(F.lit(v).alias("fleet"), "file_date", "hack", F.col(v).alias("vehicle"), "pudt",
                              "trip_time_secs", "distance", "fare"))
    trips = parts[0].unionByName(parts[1])
    x = (trips.withColumn("hour", F.hour("pudt"))
         .withColumn("l_secs", signed_log(F.col("trip_time_secs")))
         .withColumn("l_dist", signed_log(F.col("distance")))
         .withColumn("l_fare", signed_log(F.col("fare"))))
    scored = robust_scores(x, ["fleet", "hour"], ["l_secs", "l_dist", "l_fare"])
    score = F.greatest("z_l_secs", "z_l_dist", "z_l_fare")
    return scored.select("fleet", "file_date", "hack", "vehicle", "pudt", "trip_time_secs", "distance", "fare",
                         F.col("z_l_secs").alias("z_duration"), F.col("z_l_dist").alias("z_distance"),
                         F.col("z_l_fare").alias("z_fare"), score.alias("score"),
                         F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"))


def trips_per_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per class and month: recomputed from the trip feeds, and before them from the history.

    History comes under today's labels. Its figures stand on another level than
    the feeds', so each class's are scaled by the ratio of both over the months
    they share, or by that of all classes where a class shares none.
    """
    hist = read_indicator_history(spark, data_dir).where(F.col("Trips_Per_Day").isNotNull())
    label = F.col("License_Class")
    for old, new in LEGACY_LABELS.items():
        label = F.when(F.col("License_Class") == old, new).otherwise(label)
    hist = hist.select("Month_Year", label.alias("License_Class"), "Trips_Per_Day")
    current = indicator_jobs.report_source(spark, data_dir, None).select("Month_Year", "License_Class",
                                                                           "Trips_Per_Day")
    both = (hist.join(current.withColumnRenamed("Trips_Per_Day", "_now"), ["Month_Year", "License_Class"])
            .groupBy("License_Class")
            .agg(F.sum("_now").alias("_now"), F.sum("Trips_Per_Day").alias("_then")))
    common = both.agg(F.sum("_now") / F.sum("_then")).first()[0]
    older = (hist.join(current.select("Month_Year", "License_Class"), ["Month_Year", "License_Class"], "left_anti")
             .join(both, "License_Class", "left")
             .select("Month_Year", "License_Class",
                     (F.col("Trips_Per_Day") * F.coalesce(F.col("_now") / F.col("_then"), F.lit(common), F.lit(1.0))).alias("Trips_Per_Day")))
    series = older.unionByName(current.withColumn("Trips_Per_Day", F.col("Trips_Per_Day").cast("double")))
    month = F.to_date(F.concat("Month_Year", F.lit("-01")))
    return series.select("License_Class", month.alias("month"),
                         (F.year(month) * 12 + F.month(month) - 1).alias("month_index"),
                         F.col("Trips_Per_Day").cast("double").alias("trips_per_day"))


def monthly_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's trips per day for each licence class from a linear trend.

    The trend is the least-squares line through all of the class's months;
    ``points`` says how many there are. A class with a single month repeats it.
    A trend cannot forecast fewer than zero trips.
    """
    s = materialize(trips_per_day_series(spark, data_dir), "trips_per_day")
    fit = grouped_least_squares(s, ["License_Class"], "month_index", "trips_per_day")
    last = s.groupBy("License_Class").agg(F.max("month_index").alias("_last"), F.max("month").alias("last_month"),
                                               F.count(F.lit(1)).alias("points"),
                                               F.max_by("trips_per_day", "month_index").alias("_last_value"))
    j = last.join(fit, on="License_Class", how="left")
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * (F.col("_last") + 1), F.col("_last_value"))
    return j.select("License_Class", "last_month", F.add_months("last_month", 1).alias("forecast_month"),
                    F.greatest(forecast, F.lit(0.0)).alias("trips_per_day_forecast"), "points",
                    F.coalesce("slope", F.lit(0.0)).alias("slope"))


DRIVER_FEATURES = ["share_night", "share_morning", "share_afternoon", "share_evening", "avg_hours",
                   "weekend_share", "takings_per_hour"]


def driver_features(spark: SparkSession, data_dir: str,
                    shift_table: str | None = None) -> DataFrame:
    """One row per driver with the shape of their work across all months."""
    s = shift_rows(spark, data_dir, "med", shift_table).where(F.col("hack") != PLACEHOLDER_HACK)
    h = F.hour("shift_start_time")
    n = F.count(F.lit(1))
    hours = F.sum(F.greatest(F.coalesce("total_hours_per_shift", F.lit(0.0)), F.lit(0.0)))
    return s.groupBy("hack").agg(
        n.alias("shifts"),
        (F.count(F.when(h < 6, 1)) / n).alias("share_night"),
        (F.count(F.when((h >= 6) & (h < 12), 1)) / n).alias("share_morning"),
        (F.count(F.when((h >= 12) & (h < 18), 1)) / n).alias("share_afternoon"),
        (F.count(F.when(h >= 18, 1)) / n).alias("share_evening"),
        F.coalesce(F.avg("total_hours_per_shift"), F.lit(0.0)).alias("avg_hours"),
        (F.count(F.when(F.dayofweek("shift_start_time").isin(1, 7), 1)) / n).alias("weekend_share"),
        F.coalesce(F.sum("total_amount_per_shift") / F.when(hours > 0, hours), F.lit(0.0)).alias("takings_per_hour"))


def driver_pattern_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7,
                            shift_table: str | None = None) -> DataFrame:
    """Drivers clustered by work pattern with k-means on standardised features."""
    feats = materialize(driver_features(spark, data_dir, shift_table), "driver_features")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=DRIVER_FEATURES, outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(feats)
    return model.transform(feats).select("hack", "cluster", "shifts", *DRIVER_FEATURES)
