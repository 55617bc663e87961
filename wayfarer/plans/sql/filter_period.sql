-- One year's reporting rows; the year is the latest reporting year.
WITH rep AS (SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> '')
SELECT * FROM rep WHERE year = (SELECT max(year) FROM rep)
