-- The three derived ratios recomputed from the stored indicators.
SELECT country_code, year, receipts / nullif(arrivals, 0) AS rcpt_per_arvl, receipts / nullif(gdp, 0) * 100.0 AS rcpt_per_gdp, arrivals / nullif(population, 0) AS arvl_per_pop FROM published_panel
