"""DuckDB statement for the retention of for-hire drivers, by a join of all drivers with all months."""

DRIVER_COHORT_RETENTION_SQL = """
WITH worked AS (
  SELECT tlc_drivers_license_number AS driver, CAST(datetimeid // 10000 AS INTEGER) AS ym, 'fhv' AS sector FROM fhv_trips
  UNION SELECT tlc_driver_license_num, CAST(datetimeid // 10000 AS INTEGER), 'hv' FROM hv_trips),
known AS (SELECT * FROM worked WHERE driver IS NOT NULL AND ym IS NOT NULL),
cohorts AS (SELECT driver, min(ym) AS cohort FROM known GROUP BY driver),
seen AS (SELECT cohort, m.ym, driver,
                EXISTS (SELECT 1 FROM known k WHERE k.driver = c.driver AND k.ym = m.ym AND sector = 'fhv') AS f,
                EXISTS (SELECT 1 FROM known k WHERE k.driver = c.driver AND k.ym = m.ym AND sector = 'hv') AS h
         FROM cohorts c JOIN (SELECT DISTINCT ym FROM known) m ON m.ym >= c.cohort)
SELECT cohort, ym, count(*) AS drivers, count(*) FILTER (f OR h) AS active, count(*) FILTER (f AND NOT h) AS fhv_only,
       count(*) FILTER (h AND NOT f) AS hv_only, count(*) FILTER (f AND h) AS both, count(*) FILTER (f OR h) / count(*) AS retention
FROM seen GROUP BY cohort, ym"""
