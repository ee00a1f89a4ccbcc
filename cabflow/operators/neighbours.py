"""The row before each row of a long sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(rows: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], carry: Sequence[str],
                 out: str = "previous") -> DataFrame:
    """Add ``out``: a struct of the ``carry`` columns of the row before, NULL for the first row of ``keys``.

    Rows of one ``keys`` are ordered by ``order``, and ``chunk`` (a month, a day)
    must never fall along that order. The rows are sorted within each chunk only;
    a chunk's first row takes the last row of the nearest earlier chunk, which an
    aggregate combined before the shuffle finds.
    """
    keys = list(keys)
    carried = F.struct(*carry)
    within = Window.partitionBy(*keys, chunk).orderBy(*order)
    last = rows.groupBy(*keys, chunk).agg(F.max_by(carried, F.struct(*order)).alias("_last"))
    border = last.select(*keys, chunk, F.lag("_last").over(Window.partitionBy(*keys).orderBy(chunk)).alias("_border"))
    return (rows.withColumn(out, F.lag(carried).over(within)).join(border, [*keys, chunk])
            .withColumn(out, F.coalesce(out, "_border")).drop("_border"))
