"""Table readers.

Each reader takes a location and returns a lazy ``DataFrame`` with a fixed
schema, so no file footers are sampled for inference and Catalyst can push
filters and column pruning into the Parquet scan. A location is either a
directory holding ``<name>.parquet`` files or the path of one table.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.functions.expressions import month_bounds

TAXI_TABLES = {"med": "med_trips", "shl": "shl_trips"}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_taxi_trips(spark: SparkSession, data_dir: str, vehicle: str = "med") -> DataFrame:
    """All rows of a fleet's trip table (``med_trips`` or ``shl_trips``)."""
    return read_table(spark, data_dir, TAXI_TABLES[vehicle], schemas.taxi_trip_schema(vehicle))


def read_pooled_taxi_trips(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The trips of the yellow fleet, the green fleet and the relief drivers, all with a ``vehicle`` column."""
    fleets = [read_taxi_trips(spark, data_dir, v).withColumnRenamed(v, "vehicle") for v in TAXI_TABLES]
    return [*fleets, read_table(spark, data_dir, "relief_trips", schemas.relief_trip_schema())]


def read_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips", schemas.FHV_TRIP_SCHEMA)


def read_hv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hv_trips", schemas.HV_TRIP_SCHEMA)


def read_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bases", schemas.BASE_SCHEMA)


def read_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_history")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def file_date_in(start, stop) -> Column:
    """Predicate on ``file_date``: within ``[start, stop]``, both ends inclusive.

    On a table partitioned by ``file_date`` this prunes whole directories; on
    a flat Parquet table it is pushed to the row-group statistics.
    """
    return F.col("file_date").between(F.lit(_as_date(start)), F.lit(_as_date(stop)))


def daily_file_scan(trips: DataFrame, start, stop) -> DataFrame:
    """Rows of the daily files dated within ``[start, stop]``; rows pass unchanged."""
    return trips.where(file_date_in(start, stop))


def file_date_from_name(path_col: Column) -> Column:
    """Date of a daily file named ``<prefix>_yyyy-MM-dd.parquet``."""
    return F.to_date(F.regexp_extract(path_col, r"_(\d{4}-\d{2}-\d{2})\.[^./]+$", 1), "yyyy-MM-dd")


def read_named_daily_files(spark: SparkSession, directory: str, vehicle: str = "med",
                           start=None, stop=None) -> DataFrame:
    """Read a directory of daily files whose date is only in the file name.

    ``file_date`` is derived from ``_metadata.file_name``; a date range given as
    ``start``/``stop`` filters on it, and Spark skips the files outside it.
    """
    schema = schemas.taxi_trip_schema(vehicle)
    body = schemas.T.StructType([f for f in schema.fields if f.name != "file_date"])
    df = spark.read.schema(body).parquet(directory)
    df = df.withColumn("file_date", file_date_from_name(F.col("_metadata.file_name")))
    if start is not None:
        df = df.where(file_date_in(start, stop))
    return df.select(*schema.fieldNames())


def month_file_range(month) -> tuple[dt.date, dt.date]:
    first, last, _ = month_bounds(month)
    return first, last


class MissingColumns(ValueError):
    """A delimited file's header lacks columns of the table it is meant for."""


# Stands for a quoted empty field, which would otherwise be read as NULL.
_EMPTY = "\0"


def read_delimited(spark: SparkSession, directory: str, schema: schemas.T.StructType, name_glob: str = "*") -> DataFrame:
    """Rows of delimited files with a header, matched to ``schema`` by column name in any order.

    Every file is read by its own header; one that lacks a column raises
    ``MissingColumns``, and more columns are left out. Text keeps its case,
    blanks, quotes, separators and line breaks. An empty field is NULL, a quoted
    empty one is empty text. A value that doesn't fit its type fails the read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", name_glob).load(directory)
             .select("path").orderBy("path").collect())
    if not files:
        raise FileNotFoundError(f"no file {name_glob} in {directory}")
    parts = []
    for file in files:
        raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("emptyValue", _EMPTY).csv(file["path"]))
        if missing := [f.name for f in schema if f.name not in raw.columns]:
            raise MissingColumns(f"the header of {file['path']} lacks {missing}")
        parts.append(raw.select(*[_typed(f) for f in schema]))
    return reduce(DataFrame.unionByName, parts)


def _typed(field: schemas.T.StructField) -> Column:
    text = F.col(f"`{field.name}`")
    text = F.when(text == _EMPTY, "").otherwise(text)
    if field.dataType.typeName() == "string":
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} can't hold "), text)).cast(field.dataType)
    return F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).alias(field.name)


def read_history_csv(spark: SparkSession, directory: str, name_glob: str = "*fhv*") -> DataFrame:
    """Previously published report rows from the delimited files whose name matches ``name_glob``."""
    return read_delimited(spark, directory, schemas.INDICATOR_SCHEMA, name_glob)
