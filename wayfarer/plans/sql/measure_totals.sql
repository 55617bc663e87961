-- The four reported measures per reporting name and year, long form, missing as 0.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''), tot AS (SELECT country_name, year, coalesce(sum(receipts), 0.0) AS receipts, coalesce(sum(arrivals), 0.0) AS arrivals, coalesce(sum(rcpt_per_arvl), 0.0) AS spend, coalesce(sum(rcpt_per_gdp), 0.0) AS gdp_share FROM rep GROUP BY country_name, year), long AS (SELECT country_name, year, 'receipts' AS metric, receipts AS value FROM tot UNION ALL SELECT country_name, year, 'arrivals', arrivals FROM tot UNION ALL SELECT country_name, year, 'spend', spend FROM tot UNION ALL SELECT country_name, year, 'gdp_share', gdp_share FROM tot)
SELECT country_name, year, metric, value FROM long
