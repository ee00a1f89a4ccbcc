"""Dense numbering and running totals without a window over a whole group.

A running total over a sorted table is a prefix sum. Here the rows are
range-partitioned on the sort key, so each range holds a contiguous slice of
the order; every range computes local running totals in its own task, one
row per range carries the range's total, and the ranges' offsets are a
running total over those few rows. The assignment of rows to ranges is
written out once before it is used twice, so both uses see the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import materialize


# A table of at most this many rows is numbered by a plain window per group.
SINGLE_TASK_ROWS = 2_000_000


def exclusive_prefix_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                         ranges: int | None = None, single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``group`` that sort before this one.

    ``order`` must be unique within a group. The input is written once (its
    row count then comes from the Parquet footers); a table of at most
    ``single_task_rows`` rows uses a plain window per group, a larger one is
    range-partitioned so that no task holds more than one range of rows,
    whatever the size of a group.
    """
    group, order = list(group), list(order)
    df = materialize(df, "prefix_input")
    if ranges is None and df.count() <= single_task_rows:
        before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long"))
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(ranges, *group, *order)
                         .withColumn("_range", F.spark_partition_id()), "prefix_ranges")
    before = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = ranged.groupBy("_range", *group).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_range_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return (local.join(offsets, on=["_range", *group])
            .withColumn(out, (F.col("_range_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_range_offset"))
