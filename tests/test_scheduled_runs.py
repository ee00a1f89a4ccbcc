import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabflow import schemas
from cabflow.operators.indicators import ConflictingRows
from cabflow.plans.shift_jobs import scheduled_run


def daily_file(folder, day, *pickups, secs=600):
    """A made-up file of one driver's trips, named by its date."""
    at = [dt.datetime.fromisoformat(p) for p in pickups]
    table = pa.table({"hack": ["H"] * len(at), "med": ["M"] * len(at), "pudt": at, "dodt": at,
                      "trip_time_secs": pa.array([secs] * len(at), pa.int64()), "fare": [2.5] * len(at)})
    pq.write_table(table, os.path.join(folder, f"yellow_med_{day}.parquet"))


def held(spark, cache, table):
    """Shift starts that the cache and the shift table hold; both must agree."""
    cached, loaded = (sorted(map(str, df.select(*schemas.shift_table_schema("med").fieldNames()).collect()))
                      for df in (spark.read.schema(schemas.shift_table_schema("med")).parquet(cache), spark.table(table)))
    assert cached == loaded
    return sorted(r.shift_start_time.isoformat() for r in spark.table(table).collect())


def test_scheduled_run_replaces_last_month_in_both_places(spark, workdir):
    files, cache, table = f"{workdir}/files", f"{workdir}/cache", "scheduled_test_shifts"
    os.mkdir(files)
    daily_file(files, "2023-01-31", "2023-01-31T10:00:00")
    daily_file(files, "2023-02-01", "2023-01-31T09:00:00", "2023-02-01T10:00:00", "2023-02-01T10:30:00")
    daily_file(files, "2023-02-28", "2023-02-28T10:00:00")
    daily_file(files, "2023-03-01", "2023-02-28T11:00:00", "2023-03-01T10:00:00")
    february = ["2023-02-01T10:00:00", "2023-02-28T10:00:00"]
    first = scheduled_run(spark, files, cache, table, "2023-03-01")
    assert (first.load.records_before, first.load.records_after, first.load.loaded) == (0, 2, 2)
    assert held(spark, cache, table) == february
    again = scheduled_run(spark, files, cache, table, "2023-03-31")
    assert (again.load.records_before, again.load.records_after) == (2, 2) and held(spark, cache, table) == february
    scheduled_run(spark, files, cache, table, "2023-02-15")
    assert held(spark, cache, table) == ["2023-01-31T10:00:00", *february]
    for day in ("2023-02-01", "2023-02-28"):
        daily_file(files, day, f"{day}T10:00:00", secs=30_000)
    emptied = scheduled_run(spark, files, cache, table, "2023-03-15")
    assert emptied.shifts.count() == emptied.load.loaded == 0 and emptied.rejections == {"too_long": 2}
    assert held(spark, cache, table) == ["2023-01-31T10:00:00"]


@pytest.fixture
def warehouse(spark, workdir):
    """A made-up database with one trip of each feed in February 2023."""
    name = f"warehouse_{os.path.basename(workdir).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{workdir}/db'")
    at = dt.datetime(2023, 2, 3, 4)
    for table, schema, rows in (
            ("fhv_trips", schemas.FHV_TRIP_SCHEMA, [(2023020304, "B1", "D1", "P1", at, at)]),
            ("hv_trips", schemas.HV_TRIP_SCHEMA, [(2023020304, "D2", "P2", at, 60, None)]),
            ("bases", schemas.BASE_SCHEMA, [("B1", "BK", "Base")])):
        spark.createDataFrame(rows, schema).write.saveAsTable(f"{name}.{table}")
    return name


def history(folder, *rows):
    with open(f"{folder}/old_fhv.csv", "w") as fh:
        fh.write(",".join(reversed(schemas.INDICATOR_COLUMNS)) + "\n")
        fh.writelines("," * 11 + f"{trips},{label},{month}\n" for month, label, trips in rows)
