-- Totals and ratios per year at four levels, one query per level.
WITH rep AS (
  SELECT p.*, e.region FROM published_panel p LEFT JOIN economies e ON p.country_code = e.id
  WHERE p.income_level IS NOT NULL AND p.income_level <> ''
)
SELECT 'world' AS level, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS income_level, year, count(DISTINCT country_code) AS economies,
       sum(receipts) AS receipts, sum(arrivals) AS arrivals, sum(gdp) AS gdp,
       sum(receipts) FILTER (arrivals IS NOT NULL) / nullif(sum(arrivals) FILTER (receipts IS NOT NULL), 0) AS spend,
       100 * sum(receipts) FILTER (gdp IS NOT NULL) / nullif(sum(gdp) FILTER (receipts IS NOT NULL), 0) AS gdp_share
FROM rep GROUP BY year
UNION ALL
SELECT 'region' AS level, CAST(region AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS income_level, year, count(DISTINCT country_code) AS economies,
       sum(receipts) AS receipts, sum(arrivals) AS arrivals, sum(gdp) AS gdp,
       sum(receipts) FILTER (arrivals IS NOT NULL) / nullif(sum(arrivals) FILTER (receipts IS NOT NULL), 0) AS spend,
       100 * sum(receipts) FILTER (gdp IS NOT NULL) / nullif(sum(gdp) FILTER (receipts IS NOT NULL), 0) AS gdp_share
FROM rep GROUP BY year, region
UNION ALL
SELECT 'income' AS level, CAST(NULL AS VARCHAR) AS region, CAST(income_level AS VARCHAR) AS income_level, year, count(DISTINCT country_code) AS economies,
       sum(receipts) AS receipts, sum(arrivals) AS arrivals, sum(gdp) AS gdp,
       sum(receipts) FILTER (arrivals IS NOT NULL) / nullif(sum(arrivals) FILTER (receipts IS NOT NULL), 0) AS spend,
       100 * sum(receipts) FILTER (gdp IS NOT NULL) / nullif(sum(gdp) FILTER (receipts IS NOT NULL), 0) AS gdp_share
FROM rep GROUP BY year, income_level
UNION ALL
SELECT 'region_income' AS level, CAST(region AS VARCHAR) AS region, CAST(income_level AS VARCHAR) AS income_level, year, count(DISTINCT country_code) AS economies,
       sum(receipts) AS receipts, sum(arrivals) AS arrivals, sum(gdp) AS gdp,
       sum(receipts) FILTER (arrivals IS NOT NULL) / nullif(sum(arrivals) FILTER (receipts IS NOT NULL), 0) AS spend,
       100 * sum(receipts) FILTER (gdp IS NOT NULL) / nullif(sum(gdp) FILTER (receipts IS NOT NULL), 0) AS gdp_share
FROM rep GROUP BY year, region, income_level
