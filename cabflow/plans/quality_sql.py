"""DuckDB statements for the quality reports, at their default parameters."""

from cabflow.plans.shift_sql import SHIFT_BACKFILL_SQL, clean_trips_sql

TRIP_REJECTIONS_SQL = """
SELECT CAST(date_trunc('month', file_date) AS DATE) AS file_month,
       CASE WHEN pudt IS NULL THEN 'no_pickup'
            WHEN date_trunc('month', pudt) <> date_trunc('month', file_date) THEN 'leakage'
            WHEN trip_time_secs IS NULL THEN 'no_duration'
            WHEN trip_time_secs > 21600 THEN 'too_long'
            WHEN hack IS NULL THEN 'no_driver'
            WHEN med IS NULL THEN 'no_vehicle'
            ELSE 'kept' END AS reason,
       count(*) AS rows
FROM med_trips GROUP BY 1, 2"""

FEED_TRIP_REJECTIONS_SQL = """
WITH status AS (
    SELECT LIC_NO, max(CASE WHEN lic_class IS NOT NULL AND lic_class NOT IN ('PR', 'VN', 'GR') THEN 1 ELSE 0 END)
           AS usable
    FROM bases GROUP BY LIC_NO
), fhv AS (
    SELECT t.datetimeid,
           CASE WHEN t.datetimeid IS NULL THEN 'no_hour_key'
                WHEN t.tlc_drivers_license_number IS NULL THEN 'no_driver'
                WHEN t.Dispatching_base_num IS NULL THEN 'no_base'
                WHEN s.LIC_NO IS NULL THEN 'unlisted_base'
                WHEN s.usable = 0 THEN 'class_excluded'
                WHEN t.dropoff_datetime IS NULL
                     OR date_diff('minute', t.pickup_datetime, t.dropoff_datetime) >= 360 THEN 'too_long'
                ELSE 'kept' END AS reason
    FROM fhv_trips t LEFT JOIN status s ON t.Dispatching_base_num = s.LIC_NO
), hv AS (
    SELECT datetimeid,
           CASE WHEN datetimeid IS NULL THEN 'no_hour_key'
                WHEN tlc_driver_license_num IS NULL THEN 'no_driver'
                WHEN trip_time IS NULL OR trip_time >= 21600 THEN 'too_long'
                ELSE 'kept' END AS reason
    FROM hv_trips
)
SELECT 'fhv' AS feed, CAST(datetimeid // 10000 AS INTEGER) AS ym, reason, count(*) AS rows
FROM fhv WHERE reason <> 'kept' GROUP BY 1, 2, 3
UNION ALL
SELECT 'hv', CAST(datetimeid // 10000 AS INTEGER), reason, count(*) FROM hv WHERE reason <> 'kept' GROUP BY 1, 2, 3"""

HOUR_KEY_MISMATCH_SQL = """
SELECT feed, CAST(datetimeid // 10000 AS INTEGER) AS ym, count(*) AS rows,
       count(*) FILTER (WHERE datetimeid <> year(pickup_datetime) * 1000000 + month(pickup_datetime) * 10000
                                          + day(pickup_datetime) * 100 + hour(pickup_datetime)) AS mismatched
FROM (SELECT 'fhv' AS feed, datetimeid, pickup_datetime FROM fhv_trips
      UNION ALL SELECT 'hv', datetimeid, pickup_datetime FROM hv_trips) u
WHERE datetimeid IS NOT NULL GROUP BY 1, 2"""

MISFILED_TRIPS_SQL = """
SELECT fleet, file_month, pickup_month, count(*) AS trips FROM (
    SELECT 'med' AS fleet, CAST(date_trunc('month', file_date) AS DATE) AS file_month,
           CAST(date_trunc('month', pudt) AS DATE) AS pickup_month FROM med_trips WHERE pudt IS NOT NULL
    UNION ALL
    SELECT 'shl', CAST(date_trunc('month', file_date) AS DATE), CAST(date_trunc('month', pudt) AS DATE)
    FROM shl_trips WHERE pudt IS NOT NULL) u
WHERE file_month <> pickup_month GROUP BY 1, 2, 3"""

LATE_FILE_ARRIVALS_SQL = """
WITH u AS (
    SELECT 'med' AS fleet, file_date, pudt FROM med_trips WHERE pudt IS NOT NULL
    UNION ALL SELECT 'shl', file_date, pudt FROM shl_trips WHERE pudt IS NOT NULL
), b AS (
    SELECT fleet, CAST(date_trunc('month', pudt) AS DATE) AS pickup_month,
           CASE WHEN lag < 0 THEN 'early' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
                WHEN lag <= 7 THEN '2-7' WHEN lag <= 31 THEN '8-31' ELSE '32+' END AS bucket
    FROM (SELECT *, date_diff('day', CAST(pudt AS DATE), file_date) AS lag FROM u) x
)
SELECT fleet, pickup_month, bucket, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY fleet, pickup_month) AS share
FROM b GROUP BY 1, 2, 3"""


_TAXI_COLUMNS = ("file_date, hack, {v}, pudt, dodt, trip_time_secs, fare, surcharge, mtaTax, tip, tolls, "
                 "improveSurch, distance, ehailFee, total_amount")


def _repeats_sql(table: str, day: str, columns: str) -> str:
    """Repeated rows of ``table`` per day: groups of identical rows and their extra copies."""
    return f"""
SELECT '{table}' AS table_name, day, count(*) AS groups, sum(c - 1) AS extra_rows
FROM (SELECT {day} AS day, count(*) AS c FROM {table} GROUP BY {columns} HAVING count(*) > 1) g
GROUP BY 1, 2"""


REPEATED_TRIP_ROWS_SQL = "\nUNION ALL\n".join([
    _repeats_sql("med_trips", "file_date", _TAXI_COLUMNS.format(v="med")),
    _repeats_sql("shl_trips", "file_date", _TAXI_COLUMNS.format(v="shl")),
    _repeats_sql("fhv_trips", "CAST(pickup_datetime AS DATE)",
                 "datetimeid, Dispatching_base_num, tlc_drivers_license_number, license_plate, "
                 "pickup_datetime, dropoff_datetime"),
    _repeats_sql("hv_trips", "CAST(pickup_datetime AS DATE)",
                 "datetimeid, tlc_driver_license_num, license_plate, pickup_datetime, trip_time, route_id")])

DURATION_MISMATCH_TRIPS_SQL = """
SELECT hack, med, file_date, pudt, dodt, trip_time_secs, elapsed, trip_time_secs - elapsed AS diff
FROM (SELECT *, CAST(trunc((epoch_us(dodt) - epoch_us(pudt)) / 1000000) AS BIGINT) AS elapsed FROM med_trips
      WHERE pudt IS NOT NULL AND dodt IS NOT NULL AND trip_time_secs IS NOT NULL) t
WHERE abs(trip_time_secs - elapsed) > 60"""

TRIP_AMOUNT_CONSISTENCY_SQL = """
SELECT fleet, CAST(date_trunc('month', pudt) AS DATE) AS month, count(*) AS trips,
       count(*) FILTER (WHERE total_amount IS NULL OR abs(total_amount - (coalesce(fare, 0) + coalesce(surcharge, 0)
           + coalesce(mtaTax, 0) + coalesce(tip, 0) + coalesce(tolls, 0) + coalesce(improveSurch, 0)
           + coalesce(ehailFee, 0))) > 0.005) AS inconsistent,
       count(*) FILTER (WHERE fare < 0) AS negative_fare
FROM (SELECT 'med' AS fleet, * EXCLUDE (med) FROM med_trips UNION ALL BY NAME
      SELECT 'shl' AS fleet, * EXCLUDE (shl) FROM shl_trips) u
WHERE pudt IS NOT NULL GROUP BY 1, 2"""

BASE_LIST_VIOLATIONS_SQL = """
SELECT LIC_NO, count(*) AS listings, count(DISTINCT lic_class) AS classes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bases b2 WHERE b2.LIC_NO = b.LIC_NO)) = 1 AS identical_only
FROM bases b GROUP BY LIC_NO HAVING count(*) > 1"""

SHIFT_RECONCILIATION_SQL = f"""
WITH c AS (SELECT run_month AS metric_month, count(*) AS clean_trips FROM ({clean_trips_sql(month=None)}) x GROUP BY 1),
s AS (SELECT metric_month, sum(trips_per_shift) AS shift_trips, count(*) AS shifts,
             min(shift_id) = 1 AND max(shift_id) = count(*) AND count(DISTINCT shift_id) = count(*) AS ids_dense
      FROM ({SHIFT_BACKFILL_SQL}) y GROUP BY 1)
SELECT metric_month, clean_trips, shift_trips, shifts, ids_dense, clean_trips = shift_trips AS balanced
FROM c JOIN s USING (metric_month)"""

SHIFT_MONTHS_PRESENT_SQL = f"""
SELECT metric_month, count(*) AS shifts, sum(trips_per_shift) AS trips, max(shift_id) AS max_shift_id
FROM ({SHIFT_BACKFILL_SQL}) s GROUP BY 1"""

_PREV = f"""
SELECT *, lag(pudt) OVER w AS prev_pudt, lag(dodt) OVER w AS prev_dodt
FROM ({clean_trips_sql()}) c
WINDOW w AS (PARTITION BY hack, med ORDER BY pudt, dodt NULLS LAST, trip_time_secs NULLS LAST, fare NULLS LAST,
             surcharge NULLS LAST, mtaTax NULLS LAST, tip NULLS LAST, tolls NULLS LAST, improveSurch NULLS LAST,
             distance NULLS LAST, ehailFee NULLS LAST, total_amount NULLS LAST)"""

OVERLAPPING_TRIPS_SQL = f"""
SELECT hack, med, pudt, dodt, prev_pudt, prev_dodt,
       CAST(trunc((epoch_us(prev_dodt) - epoch_us(pudt)) / 1000000) AS BIGINT) AS overlap_secs
FROM ({_PREV}) p WHERE prev_dodt IS NOT NULL AND prev_dodt > pudt"""

DRIVER_REST_GAPS_SQL = f"""
SELECT CASE WHEN idle < 0 THEN 'overlap' WHEN idle < 15 THEN '0-15' WHEN idle < 60 THEN '15-60'
            WHEN idle < 240 THEN '60-240' ELSE '240+' END AS bucket, count(*) AS gaps
FROM (SELECT (epoch_us(pudt) - epoch_us(prev_dodt)) / 60000000.0 AS idle FROM ({_PREV}) p
      WHERE prev_dodt IS NOT NULL) g
GROUP BY 1"""

NEGATIVE_CRUISE_SHIFTS_SQL = f"""
SELECT metric_month, shift_id, hack, med, trips_per_shift, total_hours_per_shift, trip_hours_per_shift,
       cruise_hours_per_shift
FROM ({SHIFT_BACKFILL_SQL}) s WHERE cruise_hours_per_shift < 0"""

# Every possible number of vehicle-days is tried.
HISTORY_CONSISTENCY_SQL = """
WITH r AS (
  SELECT 'history' AS source, CAST(NULL AS DATE) AS edition_date, * FROM indicator_history
  UNION ALL BY NAME SELECT 'editions' AS source, * FROM indicator_editions),
d AS (SELECT *, day(last_day(TRY_CAST(Month_Year || '-01' AS DATE))) AS days FROM r)
SELECT source, edition_date, Month_Year, License_Class, unnest(rules) AS rule FROM (
  SELECT *, list_filter([
    CASE WHEN Vehicles_Per_Day > Unique_Vehicles OR Vehicles_Per_Day > Trips_Per_Day THEN 'vehicles_per_day' END,
    CASE WHEN Unique_Vehicles IS NOT NULL AND Avg_Days_Vehicles_on_Road IS NOT NULL AND Vehicles_Per_Day IS NOT NULL
          AND days IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM range(Vehicles_Per_Day * days, (Vehicles_Per_Day + 1) * days) t(n)
            WHERE Unique_Vehicles <> 0 AND n >= 0
              AND floor((20 * n + Unique_Vehicles) / (2 * Unique_Vehicles)) = Avg_Days_Vehicles_on_Road * 10)
         THEN 'vehicle_days' END,
    CASE WHEN Avg_Days_Vehicles_on_Road > days OR Avg_Days_Drivers_on_Road > days THEN 'days_on_road' END,
    CASE WHEN Avg_Hours_Per_Day_Per_Vehicle > 24 OR Avg_Hours_Per_Day_Per_Driver > 24 THEN 'hours_per_day' END,
    CASE WHEN Trips_Per_Day_Shared > Trips_Per_Day THEN 'shared_trips' END], lambda x: x IS NOT NULL) AS rules
  FROM d)"""

TRIP_DELIVERY_GAPS_SQL = """
WITH rows AS (
  SELECT 'med_trips' AS feed, file_date AS day FROM med_trips UNION ALL SELECT 'shl_trips', file_date FROM shl_trips
  UNION ALL SELECT 'relief_trips', file_date FROM relief_trips
  UNION ALL SELECT 'fhv_trips', CAST(pickup_datetime AS DATE) FROM fhv_trips
  UNION ALL SELECT 'hv_trips', CAST(pickup_datetime AS DATE) FROM hv_trips),
days AS (SELECT feed, CAST(d AS DATE) AS day
         FROM (VALUES ('med_trips'), ('shl_trips'), ('relief_trips'), ('fhv_trips'), ('hv_trips')) f(feed),
              generate_series(DATE '2023-01-01', DATE '2023-06-30', INTERVAL 1 DAY) g(d)),
counts AS (SELECT d.feed, d.day, count(r.day) AS trips FROM days d LEFT JOIN rows r ON r.feed = d.feed AND r.day = d.day GROUP BY ALL),
usual AS (SELECT c.*, (SELECT median(b.trips) FROM counts b WHERE b.feed = c.feed AND c.day - b.day IN (7, 14, 21, 28)) AS usual
          FROM counts c)
SELECT feed, day, trips, usual, CASE WHEN trips = 0 THEN 'missing' WHEN trips < usual / 2 THEN 'short' ELSE 'ok' END AS status
FROM usual"""

IDENTIFIER_SPELLINGS_SQL = """
WITH held AS (
  SELECT 'taxi_driver' AS kind, hack AS spelling FROM med_trips UNION ALL SELECT 'taxi_driver', hack FROM shl_trips
  UNION ALL SELECT 'taxi_driver', hack FROM relief_trips UNION ALL SELECT 'taxi_vehicle', med FROM med_trips
  UNION ALL SELECT 'taxi_vehicle', shl FROM shl_trips UNION ALL SELECT 'taxi_vehicle', vehicle FROM relief_trips
  UNION ALL SELECT 'fhv_driver', tlc_drivers_license_number FROM fhv_trips
  UNION ALL SELECT 'fhv_driver', tlc_driver_license_num FROM hv_trips UNION ALL SELECT 'fhv_vehicle', license_plate FROM fhv_trips
  UNION ALL SELECT 'fhv_vehicle', license_plate FROM hv_trips UNION ALL SELECT 'base', Dispatching_base_num FROM fhv_trips
  UNION ALL SELECT 'base', LIC_NO FROM bases),
uses AS (SELECT kind, spelling, count(*) AS uses, upper(trim(spelling, ' ')) AS identifier FROM held WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT kind, spelling, uses, (SELECT spelling FROM uses m WHERE m.kind = u.kind AND m.identifier = u.identifier
                              ORDER BY m.uses DESC, spelling LIMIT 1) AS main_spelling
FROM uses u WHERE EXISTS (SELECT 1 FROM uses o WHERE o.kind = u.kind AND o.identifier = u.identifier AND o.spelling <> u.spelling)"""
