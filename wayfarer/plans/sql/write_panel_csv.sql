-- The CSV read back: the published panel with empty strings read as NULL.
SELECT country_code, year, gdp, gdp_per_capita, population, arrivals, receipts, rcpt_per_arvl, rcpt_per_gdp, arvl_per_pop, nullif(country_name, '') AS country_name, nullif(income_level, '') AS income_level FROM published_panel
