-- Geometric-mean growth per name for receipts, arrivals and spend, leaving out the final year.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''), tot AS (SELECT country_name, year, coalesce(sum(receipts), 0.0) AS receipts, coalesce(sum(arrivals), 0.0) AS arrivals, coalesce(sum(rcpt_per_arvl), 0.0) AS spend, coalesce(sum(rcpt_per_gdp), 0.0) AS gdp_share FROM rep GROUP BY country_name, year), long AS (SELECT country_name, year, 'receipts' AS metric, receipts AS value FROM tot UNION ALL SELECT country_name, year, 'arrivals', arrivals FROM tot UNION ALL SELECT country_name, year, 'spend', spend FROM tot UNION ALL SELECT country_name, year, 'gdp_share', gdp_share FROM tot), g AS (
  SELECT country_name, metric, year, value,
         row_number() OVER (PARTITION BY country_name, metric ORDER BY year) AS rn,
         count(*) OVER (PARTITION BY country_name, metric) AS n,
         value / nullif(lag(value) OVER (PARTITION BY country_name, metric ORDER BY year), 0) AS r
  FROM long WHERE metric IN ('receipts', 'arrivals', 'spend')
), ga AS (
  SELECT country_name, metric, min(year) AS first_year, max(year) AS last_year, max(value) AS peak,
         count(*) AS n,
         sum(CASE WHEN rn > 1 AND rn < n AND (r IS NULL OR r < 0) THEN 1 ELSE 0 END) AS bad,
         sum(CASE WHEN rn > 1 AND rn < n AND r = 0 THEN 1 ELSE 0 END) AS zero,
         avg(CASE WHEN rn > 1 AND rn < n AND r > 0 THEN ln(r) END) AS mean_log
  FROM g GROUP BY country_name, metric
)
SELECT country_name, metric, CASE WHEN n < 3 THEN NULL WHEN bad > 0 THEN NULL WHEN zero > 0 THEN -100.0 ELSE (exp(mean_log) - 1.0) * 100.0 END AS growth_pct FROM ga
