-- Receipts as a percent of GDP of every published row.
SELECT country_code, year, receipts / nullif(gdp, 0) * 100.0 AS value FROM published_panel
