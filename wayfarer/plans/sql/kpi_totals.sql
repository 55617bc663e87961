-- Sums of GDP, receipts, arrivals and spend per reporting name and year, 0 when none.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> '')
SELECT country_name, year,
       coalesce(sum(gdp), 0.0) AS gdp,
       coalesce(sum(receipts), 0.0) AS receipts,
       coalesce(sum(arrivals), 0.0) AS arrivals,
       coalesce(sum(rcpt_per_arvl), 0.0) AS spend
FROM rep GROUP BY country_name, year
