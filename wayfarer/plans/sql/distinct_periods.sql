-- Reporting years newest first with the latest marked.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''), y AS (SELECT DISTINCT year FROM rep)
SELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position,
       year = (SELECT max(year) FROM y) AS is_latest
FROM y
