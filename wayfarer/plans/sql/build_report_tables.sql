-- The KPI table of the report build: totals, mean share and card labels per name and year.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''),
k AS (
  SELECT country_name, year,
         coalesce(sum(receipts), 0.0) AS receipts, coalesce(sum(gdp), 0.0) AS gdp,
         coalesce(sum(arrivals), 0.0) AS arrivals, coalesce(sum(rcpt_per_arvl), 0.0) AS spend,
         avg(rcpt_per_gdp) AS gdp_share
  FROM rep GROUP BY country_name, year
)
SELECT country_name, year, receipts, gdp, arrivals, spend, gdp_share,
       format('{:,.0f}', receipts / 1e6) || ' M$' || coalesce(' (' || format('{:.2f}', gdp_share) || '% to GDP)', '') AS receipts_label,
       format('{:,.0f}', gdp / 1e9) || ' B$' AS gdp_label,
       format('{:,.0f}', arrivals) AS arrivals_label,
       format('{:,.2f}', spend) || ' $' AS spend_label
FROM k
