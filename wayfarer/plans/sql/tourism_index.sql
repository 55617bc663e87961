-- Chained indexes over economies that report in both of two years, built year by year.
WITH RECURSIVE rep AS (
  SELECT country_code, year, max(CASE WHEN isnan(receipts) THEN NULL ELSE receipts END) AS receipts,
         max(CASE WHEN isnan(arrivals) THEN NULL ELSE arrivals END) AS arrivals
  FROM published_panel WHERE income_level <> '' GROUP BY ALL
), placed AS (
  SELECT r.*, e.region FROM rep r LEFT JOIN economies e ON r.country_code = e.id WHERE year BETWEEN 2000 AND 2020
), long AS (
  SELECT country_code, region, year, 'receipts' AS metric, receipts AS value FROM placed
  UNION ALL SELECT country_code, region, year, 'arrivals', arrivals FROM placed
), both_levels AS (
  SELECT 'world' AS level, CAST(NULL AS VARCHAR) AS region, country_code, year, metric, value FROM long
  UNION ALL SELECT 'region', region, country_code, year, metric, value FROM long
), growth AS (
  SELECT n.level, n.region, n.metric, n.year, count(*) AS economies, sum(n.value) / nullif(sum(o.value), 0) AS ratio
  FROM both_levels n JOIN both_levels o ON o.level = n.level AND o.country_code = n.country_code AND o.metric = n.metric AND o.year = n.year - 1
  WHERE n.value IS NOT NULL AND o.value IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT g.level, g.region, g.metric, CAST(y AS INTEGER) AS year, coalesce(economies, 0) AS economies, ratio
  FROM (SELECT DISTINCT level, region, metric FROM both_levels) g CROSS JOIN range(2000, 2021) t(y)
  LEFT JOIN growth w ON w.level = g.level AND w.region IS NOT DISTINCT FROM g.region AND w.metric = g.metric AND w.year = y
), chain AS (
  SELECT *, CAST(100 AS DOUBLE) AS index FROM grid WHERE year = 2000
  UNION ALL
  SELECT g.*, c.index * g.ratio FROM chain c JOIN grid g
    ON g.level = c.level AND g.region IS NOT DISTINCT FROM c.region AND g.metric = c.metric AND g.year = c.year + 1
)
SELECT level, region, metric, year, economies, (ratio - 1) * 100 AS growth_pct, index FROM chain
