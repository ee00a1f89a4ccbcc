"""How many intervals are open at once, and totals over a moving time span.

Both work in pieces of time, so no task holds a whole sector, driver or year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.expressions import MICROS_PER_HOUR, epoch_micros, first_of_month, from_epoch_micros
from cabflow.session import materialize

MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def open_by_hour(intervals: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and clock hour with an open interval: the most open at one moment, and more.

    ``intervals`` has ``group``, ``start`` and ``end``; an interval is open from
    its start up to, not including, its end. Returns ``hour`` (its first
    moment), ``peak``, ``peak_at`` (the earliest moment with that many open),
    ``started`` (intervals that start in the hour) and ``open_hours``.

    Starts and ends are first counted per moment. Then each hour is swept on its
    own, beginning with the intervals still open from before: the running sum of
    the hours' net changes, one short row per hour. An hour in which nothing
    starts or ends gets a row from that carried count alone.
    """
    moment = F.explode(F.array(
        F.struct(epoch_micros(F.col("start")).alias("at"), F.lit(1).alias("change")),
        F.struct(epoch_micros(F.col("end")).alias("at"), F.lit(-1).alias("change"))))
    moments = materialize(
        intervals.select(group, moment.alias("_m")).select(group, "_m.*").groupBy(group, "at")
        .agg(F.sum("change").alias("change"), F.count(F.when(F.col("change") > 0, 1)).alias("started"))
        .withColumn("_hour", F.col("at") - F.pmod(F.col("at"), F.lit(MICROS_PER_HOUR))), "interval_moments")
    by_hour = Window.partitionBy(group).orderBy("_hour")
    carried = (moments.groupBy(group, "_hour").agg(F.sum("change").alias("_net"))
               .withColumns({"change": F.sum("_net").over(by_hour), "_next": F.lead("_hour").over(by_hour)})
               .where("change > 0")
               .withColumn("_hour", F.explode(F.sequence(F.col("_hour") + MICROS_PER_HOUR, F.col("_next"), F.lit(MICROS_PER_HOUR)))))
    rows = moments.unionByName(carried.select(group, F.col("_hour").alias("at"), "change", F.lit(0).cast("long").alias("started"), "_hour"))
    sweep = Window.partitionBy(group, "_hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(sweep), F.col("_hour") + MICROS_PER_HOUR)
    # The default frame takes all changes of one moment together.
    swept = rows.withColumns({"_open": F.sum("change").over(sweep), "_until": until})
    return (swept.groupBy(group, "_hour")
            .agg(F.max("_open").alias("peak"), F.min(F.struct(-F.col("_open"), "at")).alias("_first"),
                 F.sum("started").alias("started"), F.sum(F.col("_open") * (F.col("_until") - F.col("at"))).alias("_micros"))
            .where("peak > 0")
            .select(group, from_epoch_micros(F.col("_hour")).alias("hour"), "peak",
                    from_epoch_micros(F.col("_first.at")).alias("peak_at"), "started",
                    (F.col("_micros") / float(MICROS_PER_HOUR)).alias("open_hours")))


def rolling_sum(rows: DataFrame, keys: Sequence[str], at: str, value: str, out: str, span_hours: int = 24,
                piece_days: int = 30) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` in the ``span_hours`` up to and with ``at``.

    The span is open at its older end, and rows of one moment include each other.
    A long sequence is split into pieces of ``piece_days``; rows of a piece's last
    ``span_hours`` are also sent to the next piece, which only adds them up.
    """
    span = span_hours * MICROS_PER_HOUR
    length = piece_days * MICROS_PER_DAY
    if span > length:
        raise ValueError("the span must fit into a piece")
    rows = rows.withColumn("_at", epoch_micros(F.col(at)))
    piece = F.floor(F.col("_at") / F.lit(length)).cast("long")
    last = F.floor((F.col("_at") + (span - 1)) / F.lit(length)).cast("long")
    window = Window.partitionBy(*keys, "_piece").orderBy("_at").rangeBetween(1 - span, 0)
    return (rows.withColumn("_own", piece).withColumn("_piece", F.explode(F.sequence(F.col("_own"), last)))
            .withColumn(out, F.sum(value).over(window)).where("_piece = _own").drop("_at", "_own", "_piece"))


def held_twice(intervals: DataFrame, keys: Sequence[str], holder: str) -> DataFrame:
    """When rows of one ``keys`` have intervals of two different ``holder`` open at once, per month.

    ``intervals`` has ``start`` and ``end``, open up to, not including, their end.
    Returns ``month`` (first day), ``hours`` with at least two holders open,
    ``first_at``, their earliest moment, and ``holders``, the different ones open in them.

    Intervals are cut at month ends, those of one holder are merged, and each
    month of ``keys`` is swept on its own. Equal intervals add nothing.
    """
    start, end = epoch_micros(F.col("start")), epoch_micros(F.col("end"))
    month = F.explode(F.sequence(first_of_month(F.col("start")), first_of_month(from_epoch_micros(end - 1)), F.expr("INTERVAL 1 MONTH")))
    opens, closes = (epoch_micros(day.cast("timestamp_ntz")) for day in (F.col("month"), F.add_months("month", 1)))
    pieces = (intervals.select(*keys, holder, start.alias("_s"), end.alias("_e"), month.alias("month"))
              .withColumns({"_s": F.greatest("_s", opens), "_e": F.least("_e", closes)}))
    keys = [*keys, "month"]
    own = Window.partitionBy(*keys, holder).orderBy("_s", "_e")
    apart = F.col("_s") > F.max("_e").over(own.rowsBetween(Window.unboundedPreceding, -1))
    merged = (pieces.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_run", F.sum("_apart").over(own))
              .groupBy(*keys, holder, "_run").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e")))
    event = F.explode(F.array(F.struct(F.col("_s").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("_e").alias("at"), F.lit(-1).alias("change"))))
    sweep = Window.partitionBy(*keys).orderBy("at")
    swept = (merged.select(*keys, holder, "_run", event.alias("_v")).select(*keys, holder, "_run", "_v.*")
             .withColumns({"_twice": (F.sum("change").over(sweep) >= 2).cast("int"), "_until": F.lead("at").over(sweep)})
             # How often it was so before: a holder took part if this grows from its interval's start to its end.
             .withColumn("_before", F.coalesce(F.sum("_twice").over(sweep.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    twice = F.col("_twice") == 1
    by_run = swept.groupBy(*keys, holder, "_run").agg(
        F.sum(F.when(twice, F.col("_until") - F.col("at"))).alias("_micros"), F.min(F.when(twice, F.col("at"))).alias("_first"),
        (F.max("_before") > F.min("_before")).alias("_part"))
    return (by_run.groupBy(*keys)
            .agg((F.sum("_micros") / float(MICROS_PER_HOUR)).alias("hours"), from_epoch_micros(F.min("_first")).alias("first_at"),
                 F.count_distinct(F.when(F.col("_part"), F.col(holder))).alias("holders")).where("hours > 0"))
