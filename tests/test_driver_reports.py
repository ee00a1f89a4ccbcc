import datetime as dt
import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from cabflow import schemas
from cabflow.plans import driver_reports, driver_sql
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_retention_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(driver_reports.driver_cohort_retention(spark, folder), driver_sql.DRIVER_COHORT_RETENTION_SQL, folder) > 0


def write_feeds(spark, folder, trips):
    """Made-up feeds from (driver, hour key, sector)."""
    at = dt.datetime(2023, 1, 1)
    for name, schema, rows in (
            ("fhv_trips", schemas.FHV_TRIP_SCHEMA, [(k, "B", d, "P", at, at) for d, k, sector in trips if sector == "fhv"]),
            ("hv_trips", schemas.HV_TRIP_SCHEMA, [(k, d, "P", at, 60, None) for d, k, sector in trips if sector == "hv"])):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_retention_equals_a_loop_over_sets(spark, workdir):
    pick = random.Random(6)
    months = [202211, 202212, 202301, 202303]
    trips = [(f"d{d}", m * 10000 + 101, pick.choice(["fhv", "hv"])) for d in range(25) for m in months if pick.random() < 0.4
             for _ in range(2)]
    # A cohort of one driver who pauses: others work in the months between.
    trips += [("alone", 202210 * 10000 + 101, "hv"), ("alone", 202303 * 10000 + 101, "fhv"), (None, 2020010101, "hv"), ("x", None, "fhv")]
    write_feeds(spark, workdir, trips)
    by = {s: {(d, k // 10000) for d, k, sector in trips if d and k and sector == s} for s in ("fhv", "hv")}
    first = {d: min(m for e, m in by["fhv"] | by["hv"] if e == d) for d, _ in by["fhv"] | by["hv"]}
    want = {}
    for cohort in set(first.values()):
        size = {d for d in first if first[d] == cohort}
        for m in {m for _, m in by["fhv"] | by["hv"] if m >= cohort}:
            f, h = ({d for d in size if (d, m) in by[s]} for s in ("fhv", "hv"))
            want[cohort, m] = (len(size), len(f | h), len(f - h), len(h - f), len(f & h), len(f | h) / len(size))
    assert {(r[0], r[1]): tuple(r[2:]) for r in driver_reports.driver_cohort_retention(spark, workdir).collect()} == want
    assert want[202210, 202212][:2] == (1, 0)


def test_churn_model_beats_doing_as_the_month_before(spark, workdir):
    """Made-up drivers: some work steadily, some every other month, some fade out before they leave."""
    pick, trips = random.Random(8), []
    for driver in range(240):
        start = pick.randrange(4)
        for month in range(1, 9):
            busy = [20, 20 * (month % 2 == start % 2), 24 >> 2 * max(0, month - start - 1)][driver % 3]
            trips += [(f"d{driver}", 20230000_00 + month * 100_00 + pick.randint(1, 28) * 100, pick.choice(["fhv", "hv"]))
                      for _ in range(busy)]
    write_feeds(spark, workdir, trips)
    got = driver_reports.driver_churn_model(spark, workdir).collect()
    held_out = [r for r in got if r.works is not None]
    assert {r.month for r in held_out} == {dt.date(2023, 8, 1)} and {r.month for r in got} == {dt.date(2023, 8, 1), dt.date(2023, 9, 1)}
    accuracy = sum((r.leaves < 0.5) == r.works for r in held_out) / len(held_out)
    worked = {d for d, k, _ in trips if k // 10000 == 202307}
    unchanged = sum((r.driver in worked) == r.works for r in held_out) / len(held_out)
    assert abs(got[0].accuracy - accuracy) < 1e-9 and abs(got[0].accuracy_unchanged - unchanged) < 1e-9
    assert accuracy > unchanged + 0.1


def test_leaving_is_what_the_fitted_model_says(spark):
    """Made-up features; the expression needs no function object that a task would have to be sent."""
    pick, names = random.Random(9), driver_reports.CHURN_FEATURES
    rows = [(*(pick.random() * 3 for _ in names), int(pick.random() < 0.7)) for _ in range(300)]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(
        spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*names, "stays"]).replace("stays double", "stays int")))
    model = LogisticRegression(labelCol="stays", regParam=0.001).fit(data)
    said = model.transform(data).select("probability", driver_reports.leaving(model.intercept, model.coefficients)).collect()
    assert all(abs(p[0] - mine) < 1e-9 for p, mine in said)
