-- Reporting rows of the first reporting name in its latest year.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''), c AS (SELECT min(country_name) AS n FROM rep),
y AS (SELECT max(year) AS y FROM rep WHERE country_name = (SELECT n FROM c))
SELECT * FROM rep WHERE country_name = (SELECT n FROM c) AND year = (SELECT y FROM y)
