-- The exported report extract equals the extract of every published row.
SELECT country_code, country_name, year, gdp, rcpt_per_gdp, arrivals, receipts AS receipt, rcpt_per_arvl FROM published_panel
