-- Every rule of the data dictionary that a panel row breaks.
WITH p AS (
  SELECT country_code, year, country_name, income_level, CASE WHEN isnan(gdp) THEN NULL ELSE gdp END AS gdp, CASE WHEN isnan(gdp_per_capita) THEN NULL ELSE gdp_per_capita END AS gdp_per_capita, CASE WHEN isnan(population) THEN NULL ELSE population END AS population, CASE WHEN isnan(arrivals) THEN NULL ELSE arrivals END AS arrivals, CASE WHEN isnan(receipts) THEN NULL ELSE receipts END AS receipts, CASE WHEN isnan(rcpt_per_arvl) THEN NULL ELSE rcpt_per_arvl END AS rcpt_per_arvl, CASE WHEN isnan(rcpt_per_gdp) THEN NULL ELSE rcpt_per_gdp END AS rcpt_per_gdp, CASE WHEN isnan(arvl_per_pop) THEN NULL ELSE arvl_per_pop END AS arvl_per_pop
  FROM published_panel
)
SELECT country_code, year, 'negative' AS rule, country_name FROM p
WHERE gdp < 0 OR gdp_per_capita < 0 OR population < 0 OR arrivals < 0 OR receipts < 0
UNION ALL
SELECT country_code, year, 'unclassified', country_name FROM p WHERE income_level IS NULL OR income_level = ''
UNION ALL
SELECT country_code, year, 'shared_name', country_name FROM p
WHERE income_level <> '' AND EXISTS (
  SELECT 1 FROM p o WHERE o.income_level <> '' AND o.country_name = p.country_name AND o.year = p.year AND o.country_code <> p.country_code)
UNION ALL
SELECT country_code, year, 'rcpt_per_arvl', country_name FROM p
WHERE (rcpt_per_arvl IS NULL) <> ((receipts / nullif(arrivals, 0)) IS NULL) OR abs(rcpt_per_arvl - (receipts / nullif(arrivals, 0))) > 1e-6 * greatest(abs(rcpt_per_arvl), abs(receipts / nullif(arrivals, 0)))
UNION ALL
SELECT country_code, year, 'rcpt_per_gdp', country_name FROM p
WHERE (rcpt_per_gdp IS NULL) <> ((100 * receipts / nullif(gdp, 0)) IS NULL) OR abs(rcpt_per_gdp - (100 * receipts / nullif(gdp, 0))) > 1e-6 * greatest(abs(rcpt_per_gdp), abs(100 * receipts / nullif(gdp, 0)))
UNION ALL
SELECT country_code, year, 'arvl_per_pop', country_name FROM p
WHERE (arvl_per_pop IS NULL) <> ((arrivals / nullif(population, 0)) IS NULL) OR abs(arvl_per_pop - (arrivals / nullif(population, 0))) > 1e-6 * greatest(abs(arvl_per_pop), abs(arrivals / nullif(population, 0)))
