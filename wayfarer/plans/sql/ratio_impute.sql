-- Arrivals filled from receipts by the ratio of the two means per code.
WITH f AS (
  SELECT country_code, year, arrivals,
         receipts * (avg(arrivals) OVER (PARTITION BY country_code)
                     / nullif(avg(receipts) OVER (PARTITION BY country_code), 0)) AS fill
  FROM published_panel
)
SELECT country_code, year, coalesce(arrivals, fill) AS arrivals, arrivals IS NULL AND fill IS NOT NULL AS imputed FROM f
