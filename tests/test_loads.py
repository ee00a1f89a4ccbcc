import pytest
from pyspark.sql import functions as F
from cabflow.plans import fleet_reports
from cabflow.plans import shift_jobs as sj
from cabflow.plans import shift_sql as q
from cabflow.session import materialize
from cabflow.sinks.tables import overwrite_partitions
from tests.compare import assert_same


def test_shift_database_load_matches_sql(spark, sf001):
    assert_same(sj.shift_database_load(spark, sf001), q.SHIFT_METRICS_SQL, sf001)


def test_monthly_run_reports_and_reruns(spark, sf001, workdir):
    table = f"{workdir}/shifts"
    run = sj.run_month(spark, sf001, "2023-01", table_path=table)
    assert run.load.records_before == 0 and run.load.loaded == run.load.records_after
    assert run.rejections["kept"] == sj.month_trips_clean(spark, sf001).count()
    first = sorted(map(tuple, run.shifts.collect()))
    again = sj.run_month(spark, sf001, "2023-01", table_path=table)
    assert again.load.records_before == run.load.records_after == again.load.records_after
    assert first == sorted(map(tuple, again.shifts.collect()))


def test_load_audit_counts(spark, sf001):
    audit = sj.shift_load_audit(spark, sf001).orderBy("metric_month").collect()
    prev = 0
    for row in audit:
        assert row.records_before == prev
        assert row.records_after == row.records_before + row.loaded
        prev = row.records_after
    months = sj.all_month_shifts(spark, sf001).groupBy("metric_month").count().collect()
    assert {r.metric_month: r["count"] for r in months} == {r.metric_month: r.loaded for r in audit}


def test_quarantine_holds_exactly_the_rejected_rows(spark, sf001, workdir):
    from cabflow.plans import quality_reports as qr
    counts = {(r.file_month, r.reason): r.rows
              for r in qr.trip_rejections(spark, sf001, quarantine_path=f"{workdir}/q").collect()}
    held = {(r.file_month, r.reason): r["count"]
            for r in spark.read.parquet(f"{workdir}/q").groupBy("file_month", "reason").count().collect()}
    assert held == {k: v for k, v in counts.items() if k[1] != "kept"}
    assert sum(counts.values()) == spark.read.parquet(f"{sf001}/med_trips.parquet").count()


def test_monthly_run_quarantines_its_rejections(spark, sf001, workdir):
    run = sj.run_month(spark, sf001, "2023-02", table_path=f"{workdir}/t", quarantine_path=f"{workdir}/q")
    held = {r.reason: r["count"] for r in spark.read.parquet(f"{workdir}/q").groupBy("reason").count().collect()}
    assert held == {k: v for k, v in run.rejections.items() if k != "kept"}


def test_a_month_without_valid_trips_becomes_empty(spark, sf001, workdir):
    table = f"{workdir}/shifts"
    sj.run_month(spark, sf001, "2023-01", table_path=table)
    kept = sj.run_month(spark, sf001, "2023-02", table_path=table).load.loaded
    trips = spark.read.parquet(f"{sf001}/med_trips.parquet")
    bad = trips.withColumn("trip_time_secs", F.lit(None).cast("long"))
    again = sj.run_month(spark, None, table_path=table, trips=bad, as_of="2023-02-15")
    assert again.shifts.count() == again.load.loaded == 0 and again.load.records_after == kept > 0
    assert sj.run_month(spark, None, "2023-03", table_path=f"{workdir}/new", trips=bad).shifts.count() == 0
    sj.incremental_refresh(spark, bad.where("file_date < '2023-03-01'"), "2023-02-10", table)
    assert spark.read.parquet(table).count() == 0


def test_equal_takings_share_a_rank(spark, monkeypatch):
    amounts = {"a": (0.1, 0.2, 0.3), "b": (0.3, 0.2, 0.1), "c": (0.5,)}
    rows = [("2023-01", h, x) for h, xs in amounts.items() for x in xs]
    shifts = spark.createDataFrame(rows, "metric_month string, hack string, total_amount_per_shift double")
    monkeypatch.setattr(fleet_reports, "shift_rows", lambda *_: shifts)
    assert {r.hack: r["rank"] for r in fleet_reports.top_drivers_by_takings(spark, "").collect()} == {"a": 1, "b": 1, "c": 3}


def test_lost_months_come_back_from_the_best_source(spark, sf001, workdir):
    trips = spark.read.parquet(f"{sf001}/med_trips.parquet").where("file_date < '2023-04-01'")
    table, cache = f"{workdir}/table", f"{workdir}/cache"
    for path in (table, cache):
        sj.incremental_refresh(spark, trips, "2022-01-01", path)

    def held(path):
        return sorted(map(str, spark.read.parquet(path).collect()))

    def lose(path, month):
        """Cut the first shift of a month."""
        rest = spark.read.parquet(path).where(f"metric_month = '{month}' AND shift_id > 1")
        overwrite_partitions(materialize(rest, "cut_month"), path, "metric_month")

    def recover():
        return {str(m)[:7]: source for m, source in sj.recover_shift_table(spark, trips, table, cache).items()}

    whole = held(table)
    for path, month in ((table, "2023-01-01"), (table, "2023-02-01"), (cache, "2023-02-01"), (cache, "2023-03-01")):
        lose(path, month)
    assert recover() == {"2023-01": "cache", "2023-02": "trips", "2023-03": "table"}
    assert held(table) == held(cache) == whole
    assert set(recover().values()) == {"table"} and held(table) == held(cache) == whole
