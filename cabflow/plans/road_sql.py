"""DuckDB statements for the reports on vehicles and drivers on the road, by plain joins of all trips."""

from cabflow.plans.shift_sql import SHIFT_BACKFILL_SQL

_POOLED = "SELECT DISTINCT * EXCLUDE (file_date) FROM"

CONCURRENT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT 'taxi' AS sector, pudt AS s, dodt AS e FROM ({_POOLED} med_trips)
  UNION ALL SELECT 'taxi', pudt, dodt FROM ({_POOLED} shl_trips)
  UNION ALL SELECT 'taxi', pudt, dodt FROM ({_POOLED} relief_trips)
  UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime FROM (SELECT DISTINCT * FROM fhv_trips)
  UNION ALL SELECT 'hv', pickup_datetime, pickup_datetime + to_seconds(trip_time) FROM (SELECT DISTINCT * FROM hv_trips)),
sound AS (SELECT * FROM trips WHERE e > s AND e - s <= INTERVAL 6 HOUR),
pieces AS (
  SELECT sector, h AS hour, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e, s >= h AS starts
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM sound)),
moments AS (SELECT DISTINCT sector, hour, s AS moment FROM pieces),
counts AS (SELECT m.sector, m.hour, m.moment, count(*) AS n FROM moments m
           JOIN pieces p ON p.sector = m.sector AND p.hour = m.hour AND p.s <= m.moment AND p.e > m.moment GROUP BY ALL),
peaks AS (SELECT sector, hour, max(n) AS peak FROM counts GROUP BY ALL)
SELECT sector, hour, peak, (SELECT min(moment) FROM counts c WHERE c.sector = k.sector AND c.hour = k.hour AND c.n = k.peak) AS peak_at,
       t.started, t.trip_hours
FROM peaks k JOIN (SELECT sector, hour, count(*) FILTER (starts) AS started,
                          sum(epoch_us(e) - epoch_us(s)) / 3600000000.0 AS trip_hours FROM pieces GROUP BY ALL) t USING (sector, hour)"""

DRIVER_ROLLING_HOURS_SQL = """
WITH trips AS (
  SELECT hack, med AS vehicle, pudt, dodt, trip_time_secs AS secs FROM med_trips
  UNION SELECT hack, shl, pudt, dodt, trip_time_secs FROM shl_trips
  UNION SELECT hack, vehicle, pudt, dodt, trip_time_secs FROM relief_trips),
valid AS (SELECT * FROM trips WHERE pudt IS NOT NULL AND hack <> '0000000' AND secs <= 21600),
loads AS (SELECT a.hack, a.vehicle, a.pudt, a.dodt, a.secs, sum(b.secs) AS load FROM valid a JOIN valid b
          ON b.hack = a.hack AND b.pudt <= a.pudt AND b.pudt > a.pudt - INTERVAL 24 HOUR GROUP BY ALL)
SELECT hack, CAST(date_trunc('month', pudt) AS DATE) AS month, count(*) AS trips, max(load) / 3600.0 AS peak_hours,
       arg_min(pudt, (-load, pudt)) AS peak_at, max(load) / 3600.0 > 10 AS over_limit
FROM loads GROUP BY 1, 2"""

VEHICLE_HANDOVERS_SQL = f"""
WITH ordered AS (
  SELECT *, lag(hack) OVER w AS from_hack, lag(shift_end_time) OVER w AS from_end FROM ({SHIFT_BACKFILL_SQL}) s
  WINDOW w AS (PARTITION BY med ORDER BY shift_start_time, hack, shift_id))
SELECT metric_month, shift_id, med, from_hack, hack AS to_hack, from_end, shift_start_time AS to_start,
       (epoch_us(shift_start_time) - epoch_us(from_end)) / 3600000000.0 AS idle_hours
FROM ordered WHERE from_hack <> hack"""


DRIVERS_IN_TWO_VEHICLES_SQL = """
WITH trips AS (
  SELECT 'taxi' AS market, hack AS driver, med AS vehicle, pudt AS s, dodt AS e FROM med_trips WHERE hack <> '0000000'
  UNION SELECT 'taxi', hack, shl, pudt, dodt FROM shl_trips WHERE hack <> '0000000'
  UNION SELECT 'taxi', hack, vehicle, pudt, dodt FROM relief_trips WHERE hack <> '0000000'
  UNION SELECT 'for-hire', tlc_drivers_license_number, license_plate, pickup_datetime, dropoff_datetime FROM fhv_trips
  UNION SELECT 'for-hire', tlc_driver_license_num, license_plate, pickup_datetime, pickup_datetime + to_seconds(trip_time) FROM hv_trips),
sound AS (SELECT * FROM trips WHERE driver IS NOT NULL AND vehicle IS NOT NULL AND e > s AND e - s <= INTERVAL 6 HOUR),
cuts AS (SELECT market, driver, s AS moment FROM sound UNION SELECT market, driver, e FROM sound
         UNION SELECT market, driver, date_trunc('month', e) FROM sound),
spans AS (SELECT *, lead(moment) OVER (PARTITION BY market, driver ORDER BY moment) AS until FROM cuts),
held AS (SELECT c.market, c.driver, c.moment, c.until, t.vehicle FROM spans c JOIN sound t
         ON t.market = c.market AND t.driver = c.driver AND t.s <= c.moment AND t.e > c.moment),
twice AS (SELECT market, driver, moment, until, list(DISTINCT vehicle) AS vehicles FROM held GROUP BY ALL HAVING count(DISTINCT vehicle) > 1)
SELECT market, driver, CAST(date_trunc('month', moment) AS DATE) AS month, sum(epoch_us(until) - epoch_us(moment)) / 3600000000.0 AS hours,
       min(moment) AS first_at, len(list_distinct(flatten(list(vehicles)))) AS vehicles
FROM twice GROUP BY 1, 2, 3"""
