"""DuckDB statements for the indicator jobs at their default parameters (as_of 2023-06-15).

Each distinct driver and vehicle is counted by a sub-select of its own, so the
tests can compare the chained Spark aggregation against them.
"""

_R1 = ("CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL ELSE CAST(CAST(sign({a}) * ((20 * abs({a}) + abs({b})) "
       "// (2 * abs({b}))) AS DECIMAL(18,0)) / 10 AS DECIMAL(9,1)) END")


def _r1(a: str, b: str) -> str:
    return _R1.format(a=a, b=b)


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE CAST(trunc({a} / {b}) AS BIGINT) END"


def active_sql(entity: str, name: str) -> str:
    """Distinct drivers or vehicles of ``trips``, and the days and hours each of them worked, added up."""
    return f"""{name} AS (
  SELECT ym, label, count(*) AS {name}, sum(on_days) AS {name}_days, sum(on_hours) AS {name}_hours
  FROM (SELECT ym, label, {entity}, count(*) AS on_hours, count(DISTINCT hour_key // 100) AS on_days
        FROM (SELECT DISTINCT ym, label, {entity}, hour_key FROM trips WHERE {entity} IS NOT NULL) GROUP BY ALL)
  GROUP BY ALL)"""


def _indicators(trips: str, minutes: str, shared: str) -> str:
    """Report rows of ``trips``: ``ym, label, hour_key, driver, plate, pickup, duration, route``."""
    return f"""
SELECT left(CAST(ym AS VARCHAR), 4) || '-' || right(CAST(ym AS VARCHAR), 2) AS Month_Year, label AS License_Class,
       {_div('n', 'month_days')} AS Trips_Per_Day, CAST(NULL AS BIGINT) AS Farebox_Per_Day,
       drivers AS Unique_Drivers, coalesce(vehicles, 0) AS Unique_Vehicles,
       {_div('coalesce(vehicles_days, 0)', 'month_days')} AS Vehicles_Per_Day,
       {_r1('vehicles_days', 'vehicles')} AS Avg_Days_Vehicles_on_Road,
       {_r1('vehicles_hours', 'vehicles_days')} AS Avg_Hours_Per_Day_Per_Vehicle,
       {_r1('drivers_days', 'drivers')} AS Avg_Days_Drivers_on_Road,
       {_r1('drivers_hours', 'drivers_days')} AS Avg_Hours_Per_Day_Per_Driver,
       {minutes} AS Avg_Minutes_Per_Trip, CAST(NULL AS DECIMAL(9,1)) AS Percent_of_Trips_Paid_with_Credit_Card,
       {shared} AS Trips_Per_Day_Shared
FROM (WITH trips AS ({trips}), {active_sql('driver', 'drivers')}, {active_sql('plate', 'vehicles')},
      totals AS (SELECT ym, label, count(*) AS n, sum(duration) AS lasted, count(route) AS pooled,
                        day(last_day(min(pickup))) AS month_days FROM trips GROUP BY ALL)
      SELECT * FROM totals JOIN drivers USING (ym, label) LEFT JOIN vehicles USING (ym, label))"""


def _within(start: int | None, end: int | None) -> str:
    return "datetimeid IS NOT NULL" if start is None else f"datetimeid BETWEEN {start} AND {end - 1}"


def fhv_indicators_sql(start: int | None = 2023030100, end: int | None = 2023070100) -> str:
    """Traditional trips, once for each reported listing of their base."""
    trips = f"""
  SELECT datetimeid // 10000 AS ym, datetimeid AS hour_key, tlc_drivers_license_number AS driver, license_plate AS plate,
         pickup_datetime AS pickup, date_diff('minute', pickup_datetime, dropoff_datetime) AS duration, NULL AS route,
         coalesce(map {{'APP': 'FHV - High Volume', 'BK': 'FHV - Black Car', 'LV': 'FHV - Livery',
                       'LX': 'FHV - Lux Limo'}}[lic_class], lic_class) AS label
  FROM bases JOIN fhv_trips ON LIC_NO = Dispatching_base_num
  WHERE {_within(start, end)} AND driver IS NOT NULL AND duration < 360 AND lic_class NOT IN ('GR', 'PR', 'VN')"""
    return _indicators(trips, f"CAST({_div('lasted', 'n')} AS DECIMAL(9,1))", "CAST(NULL AS BIGINT)")


def hv_indicators_sql(start: int | None = 2023030100, end: int | None = 2023070100) -> str:
    """App trips, which form one class."""
    trips = f"""
  SELECT datetimeid // 10000 AS ym, datetimeid AS hour_key, tlc_driver_license_num AS driver, license_plate AS plate,
         pickup_datetime AS pickup, trip_time AS duration, route_id AS route, 'FHV - High Volume' AS label
  FROM hv_trips WHERE {_within(start, end)} AND driver IS NOT NULL AND duration < 21600"""
    return _indicators(trips, _r1("lasted", "60 * n"), _div("pooled", "month_days"))


def monthly_indicators_sql(start: int | None = 2023030100, end: int | None = 2023070100) -> str:
    return f"{fhv_indicators_sql(start, end)}\nUNION\n{hv_indicators_sql(start, end)}"


_COLUMNS = ["Month_Year", "License_Class", "Trips_Per_Day", "Farebox_Per_Day", "Unique_Drivers",
            "Unique_Vehicles", "Vehicles_Per_Day", "Avg_Days_Vehicles_on_Road", "Avg_Hours_Per_Day_Per_Vehicle",
            "Avg_Days_Drivers_on_Road", "Avg_Hours_Per_Day_Per_Driver", "Avg_Minutes_Per_Trip",
            "Percent_of_Trips_Paid_with_Credit_Card", "Trips_Per_Day_Shared"]

SEEDED_HISTORY_SQL = """
SELECT * FROM indicator_history
WHERE Month_Year IS NOT NULL AND License_Class IS NOT NULL
  AND (Month_Year, License_Class) IN (SELECT (Month_Year, License_Class) FROM indicator_history
                                       GROUP BY Month_Year, License_Class HAVING count(*) = 1)"""


def merge_sql(target: str, source: str) -> str:
    """Rows of ``target`` after the upsert of ``source``."""
    cols = []
    for c in _COLUMNS:
        if c in ("Month_Year", "License_Class"):
            cols.append(f"coalesce(s.{c}, t.{c}) AS {c}")
        elif c == "Percent_of_Trips_Paid_with_Credit_Card":
            cols.append(f"CASE WHEN s.Month_Year IS NOT NULL AND t.Month_Year IS NULL THEN NULL ELSE t.{c} END AS {c}")
        elif c == "Farebox_Per_Day":
            cols.append(f"CASE WHEN s.Month_Year IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN s.Month_Year IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}")
    return (f"SELECT {', '.join(cols)} FROM ({target}) t FULL OUTER JOIN ({source}) s "
            "ON t.Month_Year = s.Month_Year AND t.License_Class = s.License_Class")


FHV_INDICATORS_SQL = fhv_indicators_sql()
HV_INDICATORS_SQL = hv_indicators_sql()
MONTHLY_INDICATORS_SQL = monthly_indicators_sql()
INDICATOR_REFRESH_SQL = merge_sql(SEEDED_HISTORY_SQL, MONTHLY_INDICATORS_SQL)
INDICATOR_RESTATEMENT_SQL = merge_sql(merge_sql(SEEDED_HISTORY_SQL, monthly_indicators_sql(2023020100, 2023060100)),
                                      MONTHLY_INDICATORS_SQL)
INDICATOR_FULL_REBUILD_SQL = merge_sql(SEEDED_HISTORY_SQL, monthly_indicators_sql(None, None))
HISTORY_SEED_SQL = SEEDED_HISTORY_SQL
INDICATOR_CONFLICTS_SQL = f"""
SELECT Month_Year, License_Class, count(*) AS distinct_rows
FROM ({MONTHLY_INDICATORS_SQL}) u GROUP BY 1, 2 HAVING count(*) > 1"""

INDICATOR_MONTH_DELTAS_SQL = f"""
WITH r AS ({INDICATOR_REFRESH_SQL})
SELECT cur.Month_Year, cur.License_Class, cur.Trips_Per_Day, prev.Trips_Per_Day AS prev_trips_per_day,
       cur.Trips_Per_Day - prev.Trips_Per_Day AS change,
       CASE WHEN prev.Trips_Per_Day <> 0 THEN (cur.Trips_Per_Day - prev.Trips_Per_Day) / prev.Trips_Per_Day END
           AS pct_change
FROM r cur LEFT JOIN r prev
  ON prev.License_Class = cur.License_Class
 AND prev.Month_Year = strftime(CAST(cur.Month_Year || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""
