-- Compound growth per reporting code from the first to the last non-NULL value.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''),
long AS (
  SELECT country_code, year, 'receipts' AS metric, receipts AS value FROM rep
  UNION ALL SELECT country_code, year, 'arrivals', arrivals FROM rep
  UNION ALL SELECT country_code, year, 'spend', rcpt_per_arvl FROM rep
), a AS (
  SELECT country_code, metric, count(value) AS c,
         arg_min(value, year) FILTER (WHERE value IS NOT NULL) AS first_v,
         arg_max(value, year) FILTER (WHERE value IS NOT NULL) AS last_v
  FROM long GROUP BY country_code, metric
)
SELECT country_code, metric,
       CASE WHEN c < 2 THEN NULL WHEN first_v = 0 THEN NULL WHEN last_v / first_v < 0 THEN NULL
            ELSE (pow(last_v / first_v, 1.0 / (c - 1)) - 1.0) * 100.0 END AS cagr_pct
FROM a
