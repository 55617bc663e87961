-- Mean of the non-NULL receipts share of GDP per reporting name and year.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> '')
SELECT country_name, year, avg(rcpt_per_gdp) AS gdp_share FROM rep GROUP BY country_name, year
