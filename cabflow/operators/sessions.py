"""Sessionization of trips into shifts.

Trips of one driver in one vehicle are ordered by pickup, then drop-off
(NULL last), then the remaining columns so equal trips have a fixed order.
A trip opens a shift when it is the first, or when its break from the previous
trip reaches ``rest_hours``:

* ``gap="span"`` (the report's rule): this drop-off minus the previous pickup;
  a NULL drop-off opens a shift.
* ``gap="idle"``: this pickup minus the previous drop-off; a NULL previous
  drop-off opens a shift.

The ordered scan is split into chunks of one pickup day per (driver, vehicle),
so no task has to hold a whole busy key. Within a chunk a window finds the
shift starts and numbers local runs; each run collapses into a *partial
shift*, the trip data is shuffled exactly once. A second, much smaller window
over the partial shifts of a (driver, vehicle) stitches runs across chunk
borders using each chunk's first and last trip, and numbers the shifts. Spark's
``session_window`` is not used: it closes sessions on a gap known from the
earlier event and merges events exactly ``rest`` apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.expressions import (MICROS_PER_HOUR, elapsed_micros, epoch_micros, from_epoch_micros,
                                           hour_key_of)
from cabflow.operators.numbering import exclusive_prefix_sum
from cabflow.session import materialize, materialize_by

SESSION_NO = "session_no"
CHUNK = "_chunk"
LOCAL = "_local"
# Number of identical trips a row stands for, and the weight it carries into its run.
COPIES = "_copies"
WEIGHT = "_weight"
# A chunk (one driver, vehicle and pickup day) with more rows than this is treated as hot.
MAX_CHUNK_ROWS = 1_000_000
# At most this many hot chunks are singled out; beyond it every row is collapsed.
MAX_HOT_CHUNKS = 100_000

# Per-run columns that stitching needs, kept on every partial shift.
BORDER_AGGS = {
    "_first_pudt": lambda: F.min("pudt"),
    "_first_dodt": lambda: F.max(F.when(F.col("_is_first"), F.col("dodt"))),
    "_last_pudt": lambda: F.max("pudt"),
    "_last_dodt": lambda: F.max(F.when(F.col("_is_last"), F.col("dodt"))),
}


def trip_order(tiebreak: Sequence[str] = ()) -> list[Column]:
    return [F.col("pudt").asc(), F.col("dodt").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def _rest_us(rest_hours: float) -> Column:
    return F.lit(int(round(rest_hours * MICROS_PER_HOUR)))


def chunk_of(chunk: str = "day") -> Column:
    """The chunk a trip falls in: its pickup day (or pickup hour key)."""
    return {"day": F.to_date, "hour": hour_key_of}[chunk](F.col("pudt"))


def collapse_hot_copies(trips: DataFrame, keys: Sequence[str], chunk: str = "day",
                        max_chunk_rows: int = MAX_CHUNK_ROWS, max_hot_chunks: int = MAX_HOT_CHUNKS) -> DataFrame:
    """Collapse identical trips of hot chunks into one row with a ``_copies`` count.

    A cheap, map-side-combined count per (keys, chunk) finds chunks holding
    more than ``max_chunk_rows`` rows; a chunk can only be that large through
    repeated rows, which all sort together and would otherwise land in one
    task. Rows of those chunks are pre-aggregated into (row, copies) before
    the sessionization shuffle; all other rows pass unchanged with one copy.
    Without hot chunks the input is returned as it is. The count reads only
    the key and pickup columns and shuffles one small row per chunk and task.
    """
    keys = list(keys)
    counts = trips.groupBy(*keys, chunk_of(chunk).alias(CHUNK)).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > max_chunk_rows).select(*keys, CHUNK).limit(max_hot_chunks + 1).collect()
    if not hot:
        return trips
    cols = trips.columns
    if len(hot) > max_hot_chunks:
        return trips.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    spark = trips.sparkSession
    hot_df = F.broadcast(spark.createDataFrame(hot, counts.select(*keys, CHUNK).schema))
    tagged = trips.withColumn(CHUNK, chunk_of(chunk))
    cold = tagged.join(hot_df, on=keys + [CHUNK], how="left_anti").drop(CHUNK).withColumn(COPIES, F.lit(1).cast("long"))
    warm = (tagged.join(hot_df, on=keys + [CHUNK], how="left_semi").drop(CHUNK)
            .groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES)))
    return cold.unionByName(warm)


def tag_chunks(trips: DataFrame, keys: Sequence[str], rest_hours: float = 4.0, gap: str = "span",
               tiebreak: Sequence[str] = (), chunk: str = "day") -> DataFrame:
    """First pass: number runs of trips within each (keys, chunk) in trip order.

    Adds ``_chunk``, ``_local`` (run number within the chunk, from 0),
    ``_is_first``/``_is_last`` (first and last trip of the chunk),
    ``_inner_break_us`` (break from the previous trip of the same chunk) and
    ``_weight`` (trips the row stands for in its run).

    A row with ``_copies`` k stands for k identical trips. Copies after the
    first follow a trip with their own pickup and drop-off, so they open a
    shift each exactly when the trip would open one after itself; such rows
    are spread over their k runs, otherwise all k trips weigh on one run.
    """
    if gap not in ("span", "idle"):
        raise ValueError("gap must be 'span' or 'idle'")
    w = Window.partitionBy(*keys, CHUNK).orderBy(*trip_order(tiebreak))
    pudt, dodt = F.col("pudt"), F.col("dodt")
    t = (trips.withColumn(CHUNK, chunk_of(chunk))
         .withColumn("_prev_pudt", F.lag("pudt").over(w))
         .withColumn("_prev_dodt", F.lag("dodt").over(w))
         .withColumn("_is_first", F.col("_prev_pudt").isNull())
         .withColumn("_is_last", F.lead("pudt").over(w).isNull()))
    if gap == "span":
        brk = elapsed_micros(F.col("_prev_pudt"), dodt)
        opens = dodt.isNull() | (brk >= _rest_us(rest_hours))
    else:
        brk = elapsed_micros(F.col("_prev_dodt"), pudt)
        opens = F.col("_prev_dodt").isNull() | (brk >= _rest_us(rest_hours))
    inner_open = F.when(~F.col("_is_first") & opens, 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    t = (t.withColumn("_inner_break_us", F.when(~F.col("_is_first"), brk))
         .withColumn("_inner_open", inner_open)
         .drop("_prev_pudt", "_prev_dodt"))
    if COPIES not in trips.columns:
        return t.withColumn(LOCAL, F.sum("_inner_open").over(running)).withColumn(WEIGHT, F.lit(1).cast("long"))
    k = F.col(COPIES)
    if gap == "span":
        self_open = dodt.isNull() | (elapsed_micros(pudt, dodt) >= _rest_us(rest_hours))
    else:
        self_open = dodt.isNull() | (elapsed_micros(dodt, pudt) >= _rest_us(rest_hours))
    split = F.col("_self_open") & (k > 1)
    return (t.withColumn("_self_open", self_open)
            .withColumn(LOCAL, F.sum(F.col("_inner_open") + F.when(F.col("_self_open"), k - 1).otherwise(0))
                        .over(running))
            .withColumn("_part", F.explode(F.when(split, F.sequence(F.lit(0).cast("long"), k - 1))
                                           .otherwise(F.array(F.lit(0).cast("long")))))
            .withColumn(LOCAL, F.when(split, F.col(LOCAL) - (k - 1) + F.col("_part")).otherwise(F.col(LOCAL)))
            .withColumn(WEIGHT, F.when(split, F.lit(1).cast("long")).otherwise(k))
            .withColumn("_is_first", F.col("_is_first") & (F.col("_part") == 0))
            .withColumn("_is_last", F.col("_is_last") & (~split | (F.col("_part") == k - 1)))
            .drop("_self_open", "_part", COPIES))


def stitch(partials: DataFrame, keys: Sequence[str], rest_hours: float = 4.0, gap: str = "span",
           number: bool = True) -> DataFrame:
    """Second pass: join runs across chunk borders and number the shifts.

    ``partials`` has one row per (keys, ``_chunk``, ``_local``) carrying the
    ``BORDER_AGGS`` columns. Adds ``_first_open`` and ``_first_break_us`` (for
    a chunk's first trip), ``session_no`` (1.. within keys) and, with
    ``number``, ``shift_id`` (see ``shift_offsets``).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(CHUNK, LOCAL)
    head = F.col(LOCAL) == 0
    has_prev = F.lag(CHUNK).over(w).isNotNull()
    prev_pudt, prev_dodt = F.lag("_last_pudt").over(w), F.lag("_last_dodt").over(w)
    if gap == "span":
        brk = elapsed_micros(prev_pudt, F.col("_first_dodt"))
        opens = ~has_prev | F.col("_first_dodt").isNull() | (brk >= _rest_us(rest_hours))
    else:
        brk = elapsed_micros(prev_dodt, F.col("_first_pudt"))
        opens = ~has_prev | prev_dodt.isNull() | (brk >= _rest_us(rest_hours))
    s = (partials
         .withColumn("_first_break_us", F.when(head & has_prev, brk))
         .withColumn("_first_open", F.when(head, F.when(opens, 1).otherwise(0)))
         .withColumn("_opens", F.when(head, F.col("_first_open")).otherwise(1))
         .withColumn(SESSION_NO, F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
         .drop("_opens"))
    if number:
        # The numbering reads the partial shifts twice (counts, then the join
        # back); writing them once to the shared folder keeps the trip stage
        # from running twice and cuts the lineage at the small side.
        s = materialize(s, "partial_shifts")
        counts = s.groupBy(*keys).agg(F.max(SESSION_NO).alias("_n"))
        s = (s.join(shift_offsets(counts, *keys), on=keys)
             .withColumn("shift_id", F.col("_offset") + F.col(SESSION_NO)).drop("_offset"))
    return s


def store_chunks(trips: DataFrame, keys: Sequence[str], rest_hours: float = 4.0, gap: str = "span",
                 tiebreak: Sequence[str] = (), chunk: str = "day") -> DataFrame:
    """``tag_chunks`` written once, by (keys, chunk): the only shuffle of the trips for results at trip grain."""
    return materialize_by(tag_chunks(trips, keys, rest_hours, gap, tiebreak, chunk), "trip_chunks", [*keys, CHUNK])


def label_trips(stored: DataFrame, runs: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add the ``columns`` of its run to every trip of ``store_chunks``.

    ``runs`` has one row per (keys, chunk, run). The runs of a chunk are gathered
    into one row, so the join is on exactly what the stored trips are kept by.
    """
    by_chunk = runs.groupBy(*keys, CHUNK).agg(F.sort_array(F.collect_list(F.struct(LOCAL, *columns))).alias("_runs"))
    return (stored.join(by_chunk, [*keys, CHUNK]).withColumn("_run", F.get("_runs", F.col(LOCAL).cast("int")))
            .withColumns({c: F.col("_run")[c] for c in columns}).drop("_runs", "_run"))


def sessionize(trips: DataFrame, keys: Sequence[str], rest_hours: float = 4.0, gap: str = "span",
               tiebreak: Sequence[str] = (), chunk: str = "day", number: bool = True) -> DataFrame:
    """Tag trips with ``break_from_last`` (hours), ``shift_start``, ``session_no`` and ``shift_id``.

    ``keys`` are (run month, driver, vehicle) and identify one ordered
    sequence; ``session_no`` numbers its shifts from 1 in time order and
    ``shift_id`` numbers all shifts of a run month densely in (driver,
    vehicle, start) order. ``pudt`` must be non-NULL.
    """
    keys = list(keys)
    stored = store_chunks(trips, keys, rest_hours, gap, tiebreak, chunk)
    partials = stored.groupBy(*keys, CHUNK, LOCAL).agg(*[f().alias(n) for n, f in BORDER_AGGS.items()])
    out = label_trips(stored, stitch(partials, keys, rest_hours, gap, number), keys,
                      ["_first_break_us", "_first_open", SESSION_NO, *(["shift_id"] if number else [])])
    brk = F.when(F.col("_is_first"), F.col("_first_break_us")).otherwise(F.col("_inner_break_us"))
    opens = F.when(F.col("_is_first"), F.col("_first_open")).otherwise(F.col("_inner_open"))
    return (out.withColumn("break_from_last", brk / F.lit(float(MICROS_PER_HOUR)))
            .withColumn("shift_start", opens == 1)
            .drop(CHUNK, LOCAL, WEIGHT, "_is_first", "_is_last", "_inner_break_us", "_inner_open",
                  "_first_break_us", "_first_open"))


def shift_offsets(pair_counts: DataFrame, month_col: str, driver: str, vehicle: str) -> DataFrame:
    """Offset of each (month, driver, vehicle) in its month's dense shift numbering.

    ``pair_counts`` holds one row per (month, driver, vehicle) with its shift
    count ``_n``; the offset is the number of shifts of the month's earlier
    (driver, vehicle) pairs, a distributed prefix sum over the pair rows.
    """
    return (exclusive_prefix_sum(pair_counts, [month_col], [driver, vehicle], "_n", "_offset")
            .select(month_col, driver, vehicle, "_offset"))


_US_SHIFT = 10 ** 16
_LOW = 10 ** 18
_NULL_MARK = 9 * 10 ** 17


def _last_trip_key() -> Column:
    """Decimal that orders trips by (pickup, drop-off with NULL last) and keeps both."""
    p = (epoch_micros(F.col("pudt")) + F.lit(_US_SHIFT)).cast("decimal(38,0)")
    d = F.when(F.col("dodt").isNull(), F.lit(_NULL_MARK)).otherwise(epoch_micros(F.col("dodt")) + F.lit(_US_SHIFT))
    return p * F.lit(_LOW).cast("decimal(38,0)") + d.cast("decimal(38,0)")


def previous_trip(trips: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = (),
                  chunk: str = "day") -> DataFrame:
    """Add ``prev_pudt``/``prev_dodt`` (previous trip of the same keys in trip order) and ``_has_prev``.

    A window within each (keys, chunk) gives the previous trip inside the
    chunk. For a chunk's first trip, the previous trip is the last one of the
    nearest earlier chunk: a per-chunk aggregate over the trips (a decimal
    maximum that orders by pickup, then drop-off with NULL last, combined on
    the map side) and a window over one row per chunk find it. The trips
    themselves are shuffled once.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*trip_order(tiebreak))
    t = (trips.withColumn(CHUNK, chunk_of(chunk))
         .withColumn("prev_pudt", F.lag("pudt").over(w))
         .withColumn("prev_dodt", F.lag("dodt").over(w))
         .withColumn("_first_in_chunk", F.row_number().over(w) == 1))
    last = (trips.groupBy(*keys, chunk_of(chunk).alias(CHUNK)).agg(F.max(_last_trip_key()).alias("_k")))
    low = (F.col("_k") % F.lit(_LOW).cast("decimal(38,0)")).cast("long")
    high = ((F.col("_k") - F.col("_k") % F.lit(_LOW).cast("decimal(38,0)")) / F.lit(_LOW)).cast("long")
    last = last.select(*keys, CHUNK, from_epoch_micros(high - F.lit(_US_SHIFT)).alias("_lp"),
                       F.when(low != _NULL_MARK, from_epoch_micros(low - F.lit(_US_SHIFT))).alias("_ld"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    border = last.select(*keys, CHUNK, F.lag("_lp").over(wc).alias("_bp"), F.lag("_ld").over(wc).alias("_bd"),
                         F.lag(CHUNK).over(wc).isNotNull().alias("_bhas"))
    j = t.join(border, on=keys + [CHUNK])
    first = F.col("_first_in_chunk")
    return (j.withColumn("_has_prev", F.when(first, F.col("_bhas")).otherwise(F.lit(True)))
            .withColumn("prev_pudt", F.when(first, F.col("_bp")).otherwise(F.col("prev_pudt")))
            .withColumn("prev_dodt", F.when(first, F.col("_bd")).otherwise(F.col("prev_dodt")))
            .drop(CHUNK, "_first_in_chunk", "_bp", "_bd", "_bhas"))
