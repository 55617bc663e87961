-- Growth up to 2019 and the gap of 2020 to that path, per reporting name and measure.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''),
tot AS (SELECT country_name, year, sum(receipts) AS receipts, sum(arrivals) AS arrivals, sum(rcpt_per_arvl) AS spend, sum(rcpt_per_gdp) AS gdp_share FROM rep GROUP BY country_name, year),
long AS (SELECT country_name, year, 'receipts' AS metric, receipts AS value FROM tot UNION ALL SELECT country_name, year, 'arrivals', arrivals FROM tot UNION ALL SELECT country_name, year, 'spend', spend FROM tot UNION ALL SELECT country_name, year, 'gdp_share', gdp_share FROM tot), present AS (
  SELECT *, value / nullif(lag(value) OVER w, 0) AS ratio, row_number() OVER w AS place
  FROM long WHERE value IS NOT NULL WINDOW w AS (PARTITION BY country_name, metric ORDER BY year)
), grown AS (
  SELECT country_name, metric,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN count(*) FILTER (place > 1 AND (ratio IS NULL OR ratio < 0)) > 0 THEN NULL
              WHEN count(*) FILTER (ratio = 0) > 0 THEN -100.0
              ELSE (exp(avg(CASE WHEN ratio > 0 THEN ln(ratio) END)) - 1) * 100 END AS growth_pct
  FROM present WHERE year <= 2019 GROUP BY ALL
), base AS (
  SELECT country_name, metric, max(value) FILTER (year = 2019) AS base_value, max(value) FILTER (year = 2020) AS shock_value
  FROM long WHERE metric <> 'gdp_share' GROUP BY ALL
), expected AS (
  SELECT *, base_value * (1 + growth_pct / 100) AS expected_value FROM base LEFT JOIN grown USING (country_name, metric)
)
SELECT country_name, metric, growth_pct, base_value, shock_value, expected_value,
       (shock_value / nullif(expected_value, 0) - 1) * 100 AS gap_pct
FROM expected
