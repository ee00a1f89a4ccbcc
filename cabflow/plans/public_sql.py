"""DuckDB statements for the published monthly report and what is built on it, at their default date."""

from cabflow.plans.fleet_sql import FLEET_ACTIVITY_SQL
from cabflow.plans.indicator_sql import INDICATOR_REFRESH_SQL, _div, _r1
from cabflow.schemas import INDICATOR_COLUMNS, INDICATOR_KEY

_MEASURES = [c for c in INDICATOR_COLUMNS if c not in INDICATOR_KEY]
_FIGURES = " UNION ALL ".join(f"SELECT * EXCLUDE ({', '.join(_MEASURES)}), '{m}' AS measure, CAST({m} AS DECIMAL(20,1)) AS value FROM named"
                              for m in _MEASURES)
_NAMES_MONTH = "regexp_full_match(Month_Year, '[0-9]{4}-(0[1-9]|1[0-2])')"

PUBLIC_MONTHLY_REPORT_SQL = f"""
{INDICATOR_REFRESH_SQL}
UNION ALL BY NAME
SELECT strftime(ym, '%Y-%m') AS Month_Year, CASE label WHEN 'med' THEN 'Yellow' ELSE 'Green' END AS License_Class,
       {_div('n', 'month_days')} AS Trips_Per_Day, CAST(trunc(farebox / month_days) AS BIGINT) AS Farebox_Per_Day,
       drivers AS Unique_Drivers, coalesce(vehicles, 0) AS Unique_Vehicles,
       {_div('coalesce(vehicles_days, 0)', 'month_days')} AS Vehicles_Per_Day,
       {_r1('vehicles_days', 'vehicles')} AS Avg_Days_Vehicles_on_Road,
       {_r1('vehicles_hours', 'vehicles_days')} AS Avg_Hours_Per_Day_Per_Vehicle,
       {_r1('drivers_days', 'drivers')} AS Avg_Days_Drivers_on_Road,
       {_r1('drivers_hours', 'drivers_days')} AS Avg_Hours_Per_Day_Per_Driver,
       {_r1('secs', '60 * n')} AS Avg_Minutes_Per_Trip
FROM ({FLEET_ACTIVITY_SQL})"""

DASHBOARD_FEED_SQL = f"""
WITH report AS ({PUBLIC_MONTHLY_REPORT_SQL}),
renamed AS (SELECT *, CASE WHEN License_Class IN ('High Volume', 'Black Car', 'Livery', 'Lux Limo') THEN 'FHV - ' || License_Class
                           ELSE License_Class END AS label, CAST(Month_Year || '-01' AS DATE) AS month FROM report WHERE {_NAMES_MONTH}),
named AS (SELECT * FROM renamed r WHERE License_Class = label OR NOT EXISTS (
            SELECT 1 FROM renamed o WHERE o.month = r.month AND o.License_Class = r.label)),
figures AS ({_FIGURES}),
spans AS (SELECT label, min(month) AS a, max(month) AS z FROM named GROUP BY label),
grid AS (SELECT label, CAST(unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT strftime(g.month, '%Y-%m') AS Month_Year, g.label AS License_Class, m.measure, f.value, y.value AS year_ago,
       CASE WHEN y.value <> 0 THEN CAST(f.value - y.value AS DOUBLE) / CAST(y.value AS DOUBLE) END AS change
FROM grid g CROSS JOIN (SELECT DISTINCT measure FROM figures) m
LEFT JOIN figures f ON f.label = g.label AND f.month = g.month AND f.measure = m.measure
LEFT JOIN figures y ON y.label = g.label AND y.month = g.month - INTERVAL 12 MONTH AND y.measure = m.measure"""

REVISION_PROFILE_SQL = f"""
WITH r AS (SELECT *, CASE WHEN starts_with(License_Class, 'FHV - ') THEN License_Class[7:] ELSE License_Class END AS class
           FROM indicator_editions WHERE {_NAMES_MONTH}),
named AS (SELECT * FROM r WHERE License_Class <> class OR NOT EXISTS (
            SELECT 1 FROM r o WHERE o.edition_date = r.edition_date AND o.Month_Year = r.Month_Year AND o.License_Class = 'FHV - ' || r.class)),
figures AS ({_FIGURES}),
compared AS (SELECT a.class, a.measure, datediff('month', CAST(a.Month_Year || '-01' AS DATE), a.edition_date) AS age,
                    abs(CAST(a.value - b.value AS DOUBLE)) / abs(CAST(b.value AS DOUBLE)) AS change
             FROM figures a JOIN figures b ON b.class = a.class AND b.measure = a.measure AND b.Month_Year = a.Month_Year
              AND b.edition_date = (SELECT max(edition_date) FROM named n WHERE n.class = a.class AND n.Month_Year = a.Month_Year
                                                                           AND n.edition_date < a.edition_date)
             WHERE a.value IS NOT NULL AND b.value <> 0)
SELECT class, measure, CAST(age AS INTEGER) AS age, count(*) AS compared, count(*) FILTER (change > 0) AS revised,
       median(change) AS median_change, max(change) AS largest_change
FROM compared GROUP BY 1, 2, 3"""
