-- Yearly changes in receipts by visitor numbers and spending per visitor.
WITH rep AS (
  SELECT country_code, year, max(CASE WHEN isnan(receipts) THEN NULL ELSE receipts END) AS receipts,
         max(CASE WHEN isnan(arrivals) THEN NULL ELSE arrivals END) AS arrivals
  FROM published_panel WHERE income_level <> '' GROUP BY ALL
), ok AS (
  SELECT *, receipts / arrivals AS spend FROM rep WHERE receipts IS NOT NULL AND arrivals > 0
), pairs AS (
  SELECT n.country_code, n.year, n.receipts AS r, n.arrivals AS a, n.spend AS s, o.receipts AS r0, o.arrivals AS a0, o.spend AS s0
  FROM ok n JOIN ok o ON o.country_code = n.country_code AND o.year = n.year - 1
)
SELECT country_code, year, r - r0 AS change, (a - a0) * (s + s0) / 2 AS visitor_effect, (s - s0) * (a + a0) / 2 AS spend_effect,
       100 * (r - r0) / nullif(sum(r0) OVER (PARTITION BY year), 0) AS growth_points
FROM pairs
