"""DuckDB statements for the fleet and for-hire reports."""

from cabflow.plans.indicator_sql import _div, _r1, active_sql
from cabflow.plans.shift_sql import SHIFT_BACKFILL_SQL, shifts_sql

_SHIFTS = f"({SHIFT_BACKFILL_SQL}) s"

TAXI_TRIP_UNION_SQL = """
SELECT 'med' AS fleet, file_date, hack, med AS vehicle, pudt, dodt, trip_time_secs, fare, surcharge, mtaTax, tip,
       tolls, improveSurch, distance, ehailFee, total_amount FROM med_trips
UNION ALL
SELECT 'shl', file_date, hack, shl, pudt, dodt, trip_time_secs, fare, surcharge, mtaTax, tip,
       tolls, improveSurch, distance, ehailFee, total_amount FROM shl_trips"""

DRIVER_MONTHLY_SUMMARY_SQL = f"""
SELECT hack, metric_month, count(*) AS shifts, sum(trips_per_shift) AS trips, count(DISTINCT med) AS vehicles,
       coalesce(sum(total_hours_per_shift), 0) AS total_hours, coalesce(sum(trip_hours_per_shift), 0) AS trip_hours,
       sum(fare_per_shift) AS fare, sum(total_amount_per_shift) AS total_amount
FROM {_SHIFTS} GROUP BY 1, 2"""

VEHICLE_DAILY_UTILIZATION_SQL = """
SELECT fleet, vehicle, CAST(pudt AS DATE) AS day, count(*) AS trips, count(DISTINCT hack) AS drivers,
       sum(trip_time_secs) / 3600.0 AS trip_hours, min(pudt) AS first_pickup, max(pudt) AS last_pickup
FROM (SELECT 'med' AS fleet, med AS vehicle, hack, pudt, trip_time_secs FROM med_trips
      UNION ALL SELECT 'shl', shl, hack, pudt, trip_time_secs FROM shl_trips) u
WHERE pudt IS NOT NULL AND trip_time_secs IS NOT NULL AND trip_time_secs <= 21600 AND vehicle IS NOT NULL
GROUP BY 1, 2, 3"""

SHIFT_LENGTH_HISTOGRAM_SQL = f"""
SELECT metric_month, CAST(least(greatest(floor(total_hours_per_shift), -1), 12) AS INTEGER) AS bucket,
       count(*) AS shifts, count(*) / sum(count(*)) OVER (PARTITION BY metric_month) AS share
FROM {_SHIFTS} WHERE total_hours_per_shift IS NOT NULL GROUP BY 1, 2"""

SHIFT_START_PROFILE_SQL = f"""
SELECT metric_weekday, CAST(hour(shift_start_time) AS INTEGER) AS start_hour, count(*) AS shifts,
       avg(total_amount_per_shift) AS avg_total_amount, avg(trips_per_shift) AS avg_trips
FROM {_SHIFTS} GROUP BY 1, 2"""

EARNINGS_PER_HOUR_BY_SHIFT_TYPE_SQL = f"""
SELECT metric_month, shift_type, count(*) AS shifts, sum(total_hours_per_shift) AS hours,
       sum(total_amount_per_shift) AS takings, sum(total_amount_per_shift) / sum(total_hours_per_shift) AS per_hour
FROM {_SHIFTS} WHERE total_hours_per_shift > 0 GROUP BY 1, 2"""

TOP_DRIVERS_BY_TAKINGS_SQL = f"""
SELECT metric_month, hack, CAST(rank AS INTEGER) AS rank, takings, shifts FROM (
    SELECT metric_month, hack, sum(total_amount_per_shift) AS takings, count(*) AS shifts,
           rank() OVER (PARTITION BY metric_month ORDER BY sum(total_amount_per_shift) DESC) AS rank
    FROM {_SHIFTS} WHERE hack <> '0000000' GROUP BY 1, 2) r
WHERE rank <= 10"""

VEHICLE_SHARED_DRIVERS_SQL = f"""
SELECT med, metric_month, count(*) AS drivers, sum(n) AS shifts, max(n) / sum(n) AS top_share
FROM (SELECT med, metric_month, hack, count(*) AS n FROM {_SHIFTS} GROUP BY 1, 2, 3) p
GROUP BY 1, 2 HAVING count(*) >= 2"""

SHIFT_DAILY_FLEET_SUMMARY_SQL = f"""
SELECT CAST(shift_start_time AS DATE) AS day, count(*) AS shifts, count(DISTINCT hack) AS drivers,
       count(DISTINCT med) AS vehicles, sum(trips_per_shift) AS trips, sum(total_amount_per_shift) AS takings,
       count(*) FILTER (WHERE shift_type = 'AM') / count(*) AS am_share
FROM {_SHIFTS} GROUP BY 1"""

# One row per fleet and month, named ``label`` and ``ym``, with all counts that the monthly figures are made of.
FLEET_ACTIVITY_SQL = f"""
WITH trips AS (
  SELECT fleet AS label, CAST(date_trunc('month', pudt) AS DATE) AS ym, CAST(strftime(pudt, '%Y%m%d%H') AS INTEGER) AS hour_key,
         hack AS driver, vehicle AS plate, trip_time_secs AS secs,
         list_sum(list_transform([fare, surcharge, mtaTax, tolls, improveSurch, ehailFee],
                                 lambda x: coalesce(CAST(x AS DECIMAL(20,2)), 0))) AS farebox
  FROM (SELECT 'med' AS fleet, med AS vehicle, * EXCLUDE (med) FROM med_trips
        UNION ALL BY NAME SELECT 'shl' AS fleet, shl AS vehicle, * EXCLUDE (shl) FROM shl_trips)
  WHERE pudt IS NOT NULL AND secs <= 21600 AND driver IS NOT NULL),
{active_sql('driver', 'drivers')}, {active_sql('plate', 'vehicles')},
totals AS (SELECT label, ym, count(*) AS n, day(last_day(ym)) AS month_days, sum(secs) AS secs, sum(farebox) AS farebox
           FROM trips GROUP BY ALL)
SELECT * FROM totals JOIN drivers USING (ym, label) LEFT JOIN vehicles USING (ym, label)"""

FLEET_MONTHLY_KPIS_SQL = f"""
SELECT label AS fleet, ym AS month, {_div('n', 'month_days')} AS trips_per_day, drivers, coalesce(vehicles, 0) AS vehicles,
       {_div('coalesce(vehicles_days, 0)', 'month_days')} AS vehicles_per_day,
       {_r1('vehicles_days', 'vehicles')} AS days_vehicles_on_road,
       {_r1('vehicles_hours', 'vehicles_days')} AS hours_per_day_per_vehicle,
       {_r1('drivers_days', 'drivers')} AS days_drivers_on_road,
       {_r1('drivers_hours', 'drivers_days')} AS hours_per_day_per_driver
FROM ({FLEET_ACTIVITY_SQL})"""

TIP_RATE_BY_HOUR_SQL = """
SELECT fleet, CAST(hour(pudt) AS INTEGER) AS hour, count(*) AS trips, count(*) FILTER (WHERE tip > 0) AS tipped,
       sum(tip) / sum(fare) AS tip_rate
FROM (SELECT 'med' AS fleet, pudt, tip, fare FROM med_trips UNION ALL SELECT 'shl', pudt, tip, fare FROM shl_trips) u
WHERE pudt IS NOT NULL AND tip IS NOT NULL AND fare > 0 GROUP BY 1, 2"""

BASE_MONTHLY_ACTIVITY_SQL = """
WITH c AS (SELECT LIC_NO, CASE WHEN count(DISTINCT lic_class) = 1 THEN max(lic_class) END AS lic_class
           FROM bases GROUP BY LIC_NO)
SELECT t.Dispatching_base_num, CAST(t.datetimeid // 10000 AS INTEGER) AS ym, c.lic_class, count(*) AS trips,
       count(DISTINCT t.tlc_drivers_license_number) AS drivers, count(DISTINCT t.license_plate) AS vehicles
FROM fhv_trips t LEFT JOIN c ON t.Dispatching_base_num = c.LIC_NO
WHERE t.Dispatching_base_num IS NOT NULL AND t.datetimeid IS NOT NULL GROUP BY 1, 2, 3"""

CROSS_SECTOR_DRIVERS_SQL = """
WITH f AS (SELECT datetimeid // 10000 AS ym, tlc_drivers_license_number AS driver, license_plate AS plate
           FROM fhv_trips WHERE datetimeid IS NOT NULL),
h AS (SELECT datetimeid // 10000 AS ym, tlc_driver_license_num AS driver, license_plate AS plate
      FROM hv_trips WHERE datetimeid IS NOT NULL),
m AS (SELECT ym FROM f UNION SELECT ym FROM h)
SELECT CAST(m.ym AS INTEGER) AS ym,
       (SELECT count(DISTINCT driver) FROM f WHERE f.ym = m.ym) AS fhv_drivers,
       (SELECT count(DISTINCT driver) FROM h WHERE h.ym = m.ym) AS hv_drivers,
       (SELECT count(*) FROM (SELECT driver FROM f WHERE f.ym = m.ym AND driver IS NOT NULL
                              INTERSECT SELECT driver FROM h WHERE h.ym = m.ym)) AS both_drivers,
       (SELECT count(*) FROM (SELECT plate FROM f WHERE f.ym = m.ym AND plate IS NOT NULL
                              INTERSECT SELECT plate FROM h WHERE h.ym = m.ym)) AS both_vehicles
FROM m"""

HV_HOURLY_SUPPLY_SQL = """
SELECT datetimeid, count(*) AS trips, count(DISTINCT license_plate) AS vehicles,
       count(DISTINCT tlc_driver_license_num) AS drivers, count(route_id) AS shared
FROM hv_trips WHERE datetimeid IS NOT NULL GROUP BY 1"""

HV_SHARED_RIDE_STATS_SQL = """
SELECT CAST(ym AS INTEGER) AS ym, sum(n) AS legs, count(*) AS rides, sum(n) / count(*) AS legs_per_ride,
       max(n) AS max_legs
FROM (SELECT datetimeid // 10000 AS ym, route_id, count(*) AS n FROM hv_trips
      WHERE datetimeid IS NOT NULL AND route_id IS NOT NULL GROUP BY 1, 2) r
GROUP BY 1"""

CLASS_DAILY_INDICATORS_SQL = """
WITH rows AS (
    SELECT t.datetimeid, t.tlc_drivers_license_number AS driver, t.license_plate AS plate,
           CASE b.lic_class WHEN 'APP' THEN 'FHV - High Volume' WHEN 'BK' THEN 'FHV - Black Car'
                            WHEN 'LV' THEN 'FHV - Livery' WHEN 'LX' THEN 'FHV - Lux Limo' ELSE b.lic_class END
               AS License_Class
    FROM fhv_trips t JOIN bases b ON t.Dispatching_base_num = b.LIC_NO
    WHERE t.datetimeid IS NOT NULL AND t.tlc_drivers_license_number IS NOT NULL
      AND t.Dispatching_base_num IS NOT NULL AND b.lic_class IS NOT NULL AND b.lic_class NOT IN ('PR', 'VN', 'GR')
      AND date_diff('minute', t.pickup_datetime, t.dropoff_datetime) < 360
    UNION ALL
    SELECT datetimeid, tlc_driver_license_num, license_plate, 'FHV - High Volume' FROM hv_trips
    WHERE datetimeid IS NOT NULL AND tlc_driver_license_num IS NOT NULL AND trip_time < 21600
)
SELECT CAST(datetimeid // 100 AS INTEGER) AS day, License_Class, count(*) AS trips,
       count(DISTINCT driver) AS drivers, count(DISTINCT plate) AS vehicles
FROM rows GROUP BY 1, 2"""

HV_DRIVER_DAYS_ON_ROAD_SQL = """
SELECT tlc_driver_license_num, CAST(datetimeid // 10000 AS INTEGER) AS ym, count(*) AS trips,
       count(DISTINCT datetimeid // 100) AS days, count(DISTINCT datetimeid) AS hours,
       count(DISTINCT datetimeid) / count(DISTINCT datetimeid // 100) AS hours_per_day,
       count(DISTINCT license_plate) AS vehicles
FROM hv_trips WHERE datetimeid IS NOT NULL AND tlc_driver_license_num IS NOT NULL GROUP BY 1, 2"""

HV_TRIP_MINUTES_BY_HOUR_SQL = f"""
SELECT CAST(datetimeid // 10000 AS INTEGER) AS ym, CAST(datetimeid % 100 AS INTEGER) AS hour, count(*) AS trips,
       {_r1('sum(trip_time)', '60 * count(*)')} AS avg_minutes
FROM hv_trips WHERE datetimeid IS NOT NULL AND trip_time < 21600 GROUP BY 1, 2"""

TIP_FARE_MODEL_SQL = """
SELECT CAST(hour(pudt) AS INTEGER) AS hour, count(*) AS rows, regr_intercept(tip, fare) AS intercept,
       regr_slope(tip, fare) AS slope, regr_r2(tip, fare) AS r2
FROM med_trips WHERE pudt IS NOT NULL AND tip > 0 AND fare > 0 GROUP BY 1 HAVING count(DISTINCT fare) >= 2"""


def _fleet_shifts(fleet: str) -> str:
    pooled = (f"(SELECT * FROM {fleet}_trips UNION ALL BY NAME SELECT * EXCLUDE (fleet, vehicle), vehicle AS {fleet} "
              f"FROM relief_trips WHERE fleet = '{fleet}') pooled")
    return f"SELECT '{fleet}' AS fleet, * RENAME ({fleet} AS vehicle) FROM ({shifts_sql(pooled, fleet, None)})"


MULTI_FLEET_SHIFTS_SQL = f"""
WITH s AS ({_fleet_shifts('med')} UNION ALL {_fleet_shifts('shl')})
SELECT *, hack <> '0000000' AND EXISTS (SELECT 1 FROM s o WHERE o.hack = s.hack AND o.metric_month = s.metric_month
                                          AND o.fleet <> s.fleet) AS both_fleets FROM s"""
