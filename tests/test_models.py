import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.operators.models import grouped_least_squares, robust_scores
from cabflow.plans import model_reports as mr
from tests.compare import duck


def test_tip_fare_model_matches_sql_regression(spark, sf001):
    want = {r[0]: r for r in duck(sf001).execute("""
        SELECT hour(pudt), count(*), regr_intercept(tip, fare), regr_slope(tip, fare), regr_r2(tip, fare)
        FROM med_trips WHERE pudt IS NOT NULL AND tip > 0 AND fare > 0 GROUP BY 1
        HAVING count(DISTINCT fare) >= 2""").fetchall()}
    got = mr.tip_fare_model(spark, sf001).collect()
    assert {r.hour for r in got} == set(want)
    for r in got:
        _, n, a, b, r2 = want[r.hour]
        assert r.rows == n
        assert r.intercept == pytest.approx(a, rel=1e-6, abs=1e-9)
        assert r.slope == pytest.approx(b, rel=1e-6)
        assert r.r2 == pytest.approx(r2, rel=1e-6)


def test_least_squares_recovers_a_line(spark):
    rows = [("g", float(x), 2.0 + 0.5 * x) for x in range(10)] + [("flat", 3.0, 1.0), ("flat", 3.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in grouped_least_squares(df, ["g"], "x", "y").collect()}
    assert set(got) == {"g"}  # a single distinct x gives no line
    assert got["g"].slope == pytest.approx(0.5) and got["g"].intercept == pytest.approx(2.0)
    assert got["g"].r2 == pytest.approx(1.0)


def test_robust_scores_flag_planted_outliers(spark):
    # Made-up trips: a tight cluster of fares with two planted extremes.
    rows = [("a", 10.0 + (i % 7) * 0.5) for i in range(200)] + [("a", 500.0), ("a", -40.0)]
    df = spark.createDataFrame(rows, "g string, fare double")
    scored = robust_scores(df, ["g"], ["fare"]).collect()
    flagged = {r.fare for r in scored if r.z_fare > 3.5}
    assert flagged == {500.0, -40.0}


def test_an_outlier_among_equal_values_scores(spark):
    scored = robust_scores(spark.createDataFrame([("a", 5.0)] * 9 + [("a", 5000.0)], "g string, fare double"), ["g"], ["fare"])
    assert {r.fare: r.z_fare > 3.5 for r in scored.collect()} == {5.0: False, 5000.0: True}


def test_history_enters_the_forecast(spark, sf001, monkeypatch):
    history = mr.read_indicator_history
    before = {r.License_Class: r for r in mr.monthly_trip_forecast(spark, sf001).collect()}
    older = F.when(F.col("Month_Year") < "2022-01", F.col("Trips_Per_Day") * 10).otherwise(F.col("Trips_Per_Day"))
    monkeypatch.setattr(mr, "read_indicator_history", lambda s, d: history(s, d).withColumn("Trips_Per_Day", older))
    after = {r.License_Class: r for r in mr.monthly_trip_forecast(spark, sf001).collect()}
    changed = [c for c in before if before[c].slope != after[c].slope]
    assert changed and max(r.points for r in before.values()) > 6


def test_shift_takings_model_beats_the_mean(spark, sf001):
    pred = mr.shift_takings_model(spark, sf001).toPandas()
    feats = mr.shift_features(spark, sf001)
    last = pred.metric_month.max()
    train_mean = feats.where(F.col("metric_month") < F.lit(last)).agg(F.avg("takings")).first()[0]
    model_err = np.mean(np.abs(pred.takings - pred.predicted))
    mean_err = np.mean(np.abs(pred.takings - train_mean))
    assert len(pred) == feats.where(F.col("metric_month") == F.lit(last)).count()
    assert model_err < mean_err


def test_trip_anomalies_cover_every_trip(spark, sf001):
    got = mr.trip_duration_anomalies(spark, sf001)
    n = duck(sf001).execute("SELECT (SELECT count(*) FROM med_trips WHERE pudt IS NOT NULL) + "
                            "(SELECT count(*) FROM shl_trips WHERE pudt IS NOT NULL)").fetchone()[0]
    assert got.count() == n
    flagged = got.where("is_anomaly").select("trip_time_secs", "distance", "fare").toPandas()
    assert 0 < len(flagged) < 0.2 * n


def test_forecast_equals_numpy_polyfit(spark, sf001):
    series = mr.trips_per_day_series(spark, sf001).toPandas()
    got = {r.License_Class: r for r in mr.monthly_trip_forecast(spark, sf001).collect()}
    for cls, g in series.groupby("License_Class"):
        g = g.sort_values("month_index")
        if g.month_index.nunique() >= 2:
            b, a = np.polyfit(g.month_index.astype(float), g.trips_per_day, 1)
            want = max(0.0, a + b * (g.month_index.max() + 1))
        else:
            want = g.trips_per_day.iloc[-1]
        assert got[cls].trips_per_day_forecast == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_clusters_are_nearest_centres(spark, sf001):
    out = mr.driver_pattern_clusters(spark, sf001).toPandas()
    assert out.hack.is_unique and "0000000" not in set(out.hack)
    x = out[mr.DRIVER_FEATURES].to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    centres = np.stack([z[out.cluster.to_numpy() == c].mean(axis=0) for c in sorted(out.cluster.unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(out.cluster.unique()))[nearest]
    assert (labels == out.cluster.to_numpy()).mean() > 0.95
