"""DuckDB statements for the shift jobs, written as one ordered window per
(month, driver, vehicle) over whole months, for comparison with the chunked
Spark plan. Parameters default to the yellow fleet and January 2023.
"""

_TIEBREAK = ("trip_time_secs, fare, surcharge, mtaTax, tip, tolls, improveSurch, distance, ehailFee, "
             "total_amount")


def clean_trips_sql(table: str = "med_trips", vehicle: str = "med", month: str | None = "2023-01") -> str:
    """Valid trips with ``run_month``; ``month=None`` keeps every month (file month = pickup month)."""
    base = (f"trip_time_secs IS NOT NULL AND trip_time_secs <= 21600 AND hack IS NOT NULL "
            f"AND {vehicle} IS NOT NULL AND pudt IS NOT NULL")
    if month is None:
        return (f"SELECT *, CAST(date_trunc('month', file_date) AS DATE) AS run_month FROM {table} "
                f"WHERE {base} AND date_trunc('month', pudt) = date_trunc('month', file_date)")
    first = f"DATE '{month}-01'"
    return (f"SELECT *, {first} AS run_month FROM {table} "
            f"WHERE {base} AND file_date >= {first} AND file_date < {first} + INTERVAL 1 MONTH "
            f"AND pudt >= CAST({first} AS TIMESTAMP) AND pudt < CAST({first} + INTERVAL 1 MONTH AS TIMESTAMP)")


def tagged_trips_sql(table: str = "med_trips", vehicle: str = "med", month: str | None = "2023-01",
                     gap: str = "span", rest_us: int = 14400000000) -> str:
    """Valid trips with ``pos``, ``break_from_last``, ``shift_start``, ``session_no`` and ``shift_id``."""
    part = f"run_month, hack, {vehicle}"
    order = f"pudt, dodt NULLS LAST, {_TIEBREAK.replace(',', ' NULLS LAST,')} NULLS LAST"
    if gap == "span":
        brk = "CASE WHEN prev_pudt IS NOT NULL THEN (epoch_us(dodt) - epoch_us(prev_pudt)) / 3600000000.0 END"
        opens = f"prev_pudt IS NULL OR dodt IS NULL OR epoch_us(dodt) - epoch_us(prev_pudt) >= {rest_us}"
    else:
        brk = "CASE WHEN prev_pudt IS NOT NULL THEN (epoch_us(pudt) - epoch_us(prev_dodt)) / 3600000000.0 END"
        opens = f"prev_pudt IS NULL OR prev_dodt IS NULL OR epoch_us(pudt) - epoch_us(prev_dodt) >= {rest_us}"
    return f"""
WITH clean AS ({clean_trips_sql(table, vehicle, month)}),
ordered AS (
    SELECT *, row_number() OVER w AS pos, lag(pudt) OVER w AS prev_pudt, lag(dodt) OVER w AS prev_dodt
    FROM clean WINDOW w AS (PARTITION BY {part} ORDER BY {order})
), flagged AS (
    SELECT *, {brk} AS break_from_last, ({opens}) AS shift_start FROM ordered
), numbered AS (
    SELECT *, sum(CASE WHEN shift_start THEN 1 ELSE 0 END)
                  OVER (PARTITION BY {part} ORDER BY pos ROWS UNBOUNDED PRECEDING) AS session_no
    FROM flagged
), ids AS (
    SELECT {part}, session_no,
           row_number() OVER (PARTITION BY run_month ORDER BY hack, {vehicle}, session_no) AS shift_id
    FROM (SELECT DISTINCT {part}, session_no FROM numbered) d
)
SELECT n.*, ids.shift_id FROM numbered n JOIN ids USING ({part}, session_no)"""


def shifts_sql(table: str = "med_trips", vehicle: str = "med", month: str | None = "2023-01",
               gap: str = "span", rest_us: int = 14400000000) -> str:
    """The shift table."""
    return f"""
WITH tagged AS ({tagged_trips_sql(table, vehicle, month, gap, rest_us)}),
shifts AS (
    SELECT run_month, hack, {vehicle}, shift_id,
           min(pudt) AS shift_start_time,
           arg_max(dodt, pos) FILTER (WHERE dodt IS NOT NULL) AS shift_end_time,
           count(*) AS trips_per_shift,
           sum(trip_time_secs) AS secs,
           coalesce(sum(distance), 0) AS distance_per_shift,
           coalesce(sum(fare), 0) AS fare_per_shift,
           coalesce(sum(tip), 0) AS tip_per_shift,
           coalesce(sum(improveSurch), 0) AS surcharge_per_shift,
           coalesce(sum(total_amount), 0) AS total_amount_per_shift
    FROM tagged GROUP BY run_month, hack, {vehicle}, shift_id
), rounded AS (
    SELECT *,
           round_even((epoch_us(shift_end_time) - epoch_us(shift_start_time)) / 3600000000.0 * 100, 0) / 100
               AS total_hours_per_shift,
           round_even(secs / 3600.0 * 100, 0) / 100 AS trip_hours_per_shift
    FROM shifts
)
SELECT hack, {vehicle}, shift_id, shift_start_time, shift_end_time, trips_per_shift,
       total_hours_per_shift, trip_hours_per_shift,
       round_even((total_hours_per_shift - trip_hours_per_shift) * 100, 0) / 100 AS cruise_hours_per_shift,
       distance_per_shift, fare_per_shift, tip_per_shift, surcharge_per_shift, total_amount_per_shift,
       CASE WHEN hour(shift_start_time) < 12 THEN 'AM' ELSE 'PM' END AS shift_type,
       dayname(shift_start_time) AS metric_weekday,
       run_month AS metric_month
FROM rounded"""


SHIFT_METRICS_SQL = shifts_sql()
SHIFT_METRICS_GREEN_SQL = shifts_sql("shl_trips", "shl")
SHIFT_METRICS_IDLE_GAP_SQL = shifts_sql(gap="idle")
SHIFT_BACKFILL_SQL = shifts_sql(month=None)
GREEN_SHIFT_BACKFILL_SQL = shifts_sql("shl_trips", "shl", month=None)
SHIFT_PREVIEW_SQL = f"SELECT * FROM ({SHIFT_METRICS_SQL}) s WHERE shift_id <= 5"

MONTH_TRIPS_CLEAN_SQL = f"""
SELECT hack, med, pudt, dodt, fare, surcharge, mtaTax, tip, tolls, improveSurch, distance, ehailFee,
       trip_time_secs / 3600.0 AS trip_time_hours, total_amount
FROM ({clean_trips_sql()}) c"""

DAILY_FILE_SCAN_SQL = """
SELECT * FROM med_trips WHERE file_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'"""

TRIP_SESSIONS_SQL = f"""
SELECT hack, med, pudt, dodt, trip_time_secs,
       CASE WHEN dodt IS NULL THEN NULL ELSE break_from_last END AS break_from_last,
       shift_start, shift_id
FROM ({tagged_trips_sql()}) t"""

TRIPS_WITH_SHIFT_TOTALS_SQL = f"""
SELECT t.hack, t.med, t.pudt, t.dodt, t.shift_id, s.trips_per_shift, s.shift_end_time,
       s.total_hours_per_shift, s.trip_hours_per_shift, s.cruise_hours_per_shift, s.fare_per_shift
FROM ({tagged_trips_sql()}) t JOIN ({SHIFT_METRICS_SQL}) s USING (shift_id)"""

SHIFT_LOAD_AUDIT_SQL = f"""
SELECT metric_month,
       coalesce(sum(loaded) OVER (ORDER BY metric_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS records_before,
       sum(loaded) OVER (ORDER BY metric_month ROWS UNBOUNDED PRECEDING) AS records_after,
       loaded
FROM (SELECT metric_month, count(*) AS loaded FROM ({SHIFT_BACKFILL_SQL}) s GROUP BY 1) m"""

SHIFT_BREAK_SENSITIVITY_SQL = "\nUNION ALL\n".join(f"""
SELECT CAST({h} AS DOUBLE) AS rest_hours, metric_month, count(*) AS shifts, sum(trips_per_shift) AS trips,
       avg(trips_per_shift) AS avg_trips_per_shift, avg(total_hours_per_shift) AS avg_total_hours
FROM ({shifts_sql(month=None, rest_us=int(h * 3600000000))}) s GROUP BY metric_month""" for h in (2, 3, 4, 5, 6))
