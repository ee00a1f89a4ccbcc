"""Month-partitioned Parquet tables with key checks, load audits and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyViolation(ValueError):
    """Rows with a NULL or repeated key were about to be written."""


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per offending key: NULL in any key column, or held by more than one row."""
    key = list(key)
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in key]) == 1 if len(key) > 1 \
        else F.col(key[0]).isNull()
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(null_key | (F.col("rows") > 1)))


def assert_key(df: DataFrame, key: Sequence[str], what: str = "rows") -> None:
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        raise KeyViolation(f"{what}: NULL or repeated key {list(key)}, e.g. {[r.asDict() for r in bad]}")


def table_rows(spark: SparkSession, path: str) -> int:
    """Row count of a Parquet table, 0 if it does not exist yet."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Spark stages the new files and swaps the partitions in at job commit, so a
    job that fails leaves the table as it was and a rerun gives the same table.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: Sequence) -> None:
    """Replace the partitions ``values``, also those that ``df`` has no rows for: they become empty."""
    overwrite_partitions(df, path, partition_col)
    filled = {r[0] for r in df.select(partition_col).distinct().collect()}
    for value in set(values) - filled:
        (df.drop(partition_col).where(F.lit(False)).coalesce(1)
         .write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}"))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table back with its columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


@dataclass
class LoadReport:
    records_before: int
    records_after: int
    loaded: int
