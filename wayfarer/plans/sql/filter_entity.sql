-- One name's reporting history; the name is the first reporting name.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> '')
SELECT * FROM rep WHERE country_name = (SELECT min(country_name) FROM rep)
