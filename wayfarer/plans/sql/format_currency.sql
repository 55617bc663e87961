-- Spend per visitor as dollars per reporting name and year.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''), tot AS (SELECT country_name, year, coalesce(sum(receipts), 0.0) AS receipts, coalesce(sum(arrivals), 0.0) AS arrivals, coalesce(sum(rcpt_per_arvl), 0.0) AS spend, coalesce(sum(rcpt_per_gdp), 0.0) AS gdp_share FROM rep GROUP BY country_name, year)
SELECT country_name, year, spend, '$ ' || format('{:,.2f}', spend) AS spend_label FROM tot
