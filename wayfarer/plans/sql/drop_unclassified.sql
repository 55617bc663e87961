-- Published rows that carry an income class.
SELECT * FROM published_panel WHERE income_level IS NOT NULL AND income_level <> ''
