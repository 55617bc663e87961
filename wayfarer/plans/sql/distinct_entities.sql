-- Reporting names with the number of distinct codes carrying each.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> '')
SELECT country_name, count(DISTINCT country_code) AS codes FROM rep GROUP BY country_name
