-- Receipts per arrival of every published row.
SELECT country_code, year, receipts / nullif(arrivals, 0) AS value FROM published_panel
