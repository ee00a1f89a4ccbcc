import datetime as dt
import os
import re

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.operators import shifts as shift_ops
from cabflow.operators import trips as trip_ops
from cabflow.plans import shift_jobs, shift_sql
from cabflow.sources.tables import (MissingColumns, read_delimited, read_history_csv, read_named_daily_files,
                                    read_taxi_trips)
from tests.compare import assert_same


def test_named_daily_files_by_date_range(spark, workdir):
    # Made-up daily files named <prefix>_yyyy-MM-dd.parquet without a date column.
    for day in ("2020-01-31", "2020-02-01", "2020-02-15", "2020-02-29", "2020-03-01"):
        table = pa.table({"hack": ["H1"], "med": ["M1"], "pudt": [dt.datetime.fromisoformat(day + " 08:00:00")]})
        pq.write_table(table, os.path.join(workdir, f"med_{day}.parquet"))
    df = read_named_daily_files(spark, workdir, "med", "2020-02-01", "2020-02-29")
    assert sorted(r.file_date for r in df.collect()) == [dt.date(2020, 2, 1), dt.date(2020, 2, 15),
                                                          dt.date(2020, 2, 29)]
    assert df.columns == schemas.taxi_trip_schema("med").fieldNames()


def test_history_csv_goes_by_column_name(spark, workdir):
    """Made-up files whose columns come in another order, one of them with a column more."""
    names = sorted(schemas.INDICATOR_COLUMNS)
    row = {"Month_Year": "2019-01", "License_Class": '"Lux, ""the""\r\nLimo "', "Trips_Per_Day": "7", "Avg_Minutes_Per_Trip": "25.2"}
    for label, header in ((row["License_Class"], names), ('""', ["extra", *reversed(names)])):
        with open(os.path.join(workdir, f"fhv_{len(header)}.csv"), "w", newline="") as fh:
            fh.write(",".join(header) + "\n" + ",".join((row | {"License_Class": label, "extra": "x"}).get(c, "") for c in header) + "\n")
    got = {r.License_Class: r for r in read_history_csv(spark, workdir).collect()}
    assert set(got) == {'Lux, "the"\r\nLimo ', ""}
    assert all(r.Trips_Per_Day == 7 and r.Unique_Drivers is None and str(r.Avg_Minutes_Per_Trip) == "25.2" for r in got.values())


def test_delimited_files_must_fit(spark, workdir):
    want = schemas.T.StructType.fromDDL("name string, n long")
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, workdir, want)
    with open(os.path.join(workdir, "a.csv"), "w") as fh:
        fh.write("n,name\nmany,x\n")
    with pytest.raises(Exception, match="n can't hold many"):
        read_delimited(spark, workdir, want).collect()
    with open(os.path.join(workdir, "b.csv"), "w") as fh:
        fh.write("n,Label\n1,x\n")
    with pytest.raises(MissingColumns, match="name"):
        read_delimited(spark, workdir, want)


def test_partitioned_layout_prunes_folders(spark, sf001, workdir):
    # The same trips laid out one folder per delivery date, as a production table would be.
    path = os.path.join(workdir, "med_trips.parquet")
    read_taxi_trips(spark, sf001, "med").write.partitionBy("file_date").parquet(path)
    df = shift_jobs.shift_metrics(spark, workdir)
    assert_same(df, shift_sql.SHIFT_METRICS_SQL, sf001)
    scan = shift_jobs.month_trips_clean(spark, workdir)
    plan = scan._sc._jvm.PythonSQLUtils.explainString(scan._jdf.queryExecution(), "formatted")
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert re.search(r"file_date#\d+ >= 2023-01-01", filters) and re.search(r"file_date#\d+ <= 2023-01-31", filters)


def test_window_totals_equal_joined_totals(spark, sf001):
    trips = trip_ops.clean_month(read_taxi_trips(spark, sf001, "med"), "2023-01", "med")
    tagged = shift_ops.tag_shifts(trips, "med")
    cols = ["hack", "med", "pudt", "dodt", "shift_id", "trips_per_shift", "shift_end_time", "total_hours_per_shift",
            "trip_hours_per_shift", "cruise_hours_per_shift", "fare_per_shift"]
    joined = shift_ops.trips_with_shift_totals(trips, "med")
    windowed = shift_ops.shift_totals_by_window(tagged, "med").select(*cols)
    # Sums of money may differ in their last digits by the order of the trips.
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols[:-1]], F.round(cols[-1], 6).cast("string"))
    a = sorted(r[0] for r in joined.select(key).collect())
    b = sorted(r[0] for r in windowed.select(key).collect())
    assert a == b
