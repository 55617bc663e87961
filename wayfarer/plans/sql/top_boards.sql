-- All four yearly top-five boards.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''), tot AS (SELECT country_name, year, coalesce(sum(receipts), 0.0) AS receipts, coalesce(sum(arrivals), 0.0) AS arrivals, coalesce(sum(rcpt_per_arvl), 0.0) AS spend, coalesce(sum(rcpt_per_gdp), 0.0) AS gdp_share FROM rep GROUP BY country_name, year), long AS (SELECT country_name, year, 'receipts' AS metric, receipts AS value FROM tot UNION ALL SELECT country_name, year, 'arrivals', arrivals FROM tot UNION ALL SELECT country_name, year, 'spend', spend FROM tot UNION ALL SELECT country_name, year, 'gdp_share', gdp_share FROM tot),
r AS (SELECT metric, year, row_number() OVER (PARTITION BY metric, year ORDER BY value DESC, country_name) AS rank, country_name, value FROM long)
SELECT metric, year, CAST(rank AS INTEGER) AS rank, country_name, value, CASE metric WHEN 'receipts' THEN format('{:,.2f}', value / 1e9) || ' B' WHEN 'arrivals' THEN format('{:,.0f}', value / 1e6) || ' M' WHEN 'spend' THEN '$ ' || format('{:,.2f}', value) WHEN 'gdp_share' THEN format('{:.2f}', value) || '%' END AS label FROM r WHERE rank <= 5
