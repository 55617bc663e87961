-- The fill repeated for every observed value with that value hidden, and its mean error per economy and series.
WITH ext_long AS (
  SELECT economy, series, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([YR2000, YR2001, YR2002, YR2003, YR2004, YR2005, YR2006, YR2007, YR2008, YR2009, YR2010, YR2011, YR2012, YR2013, YR2014, YR2015, YR2016, YR2017, YR2018, YR2019, YR2020]) AS raw_value
  FROM indicator_extract WHERE series IN ('ST.INT.ARVL', 'ST.INT.RCPT.CD')
), ext_cells AS (
  SELECT economy, series, year, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value FROM ext_long
), cells AS (
  SELECT economy, year,
         avg(CASE WHEN series = 'ST.INT.ARVL' THEN value END) AS arrivals,
         avg(CASE WHEN series = 'ST.INT.RCPT.CD' THEN value END) AS receipts
  FROM ext_cells GROUP BY economy, year
), trials AS (
  SELECT economy, 'ST.INT.ARVL' AS series, year AS hidden, arrivals AS truth FROM cells WHERE arrivals IS NOT NULL
  UNION ALL SELECT economy, 'ST.INT.RCPT.CD', year, receipts FROM cells WHERE receipts IS NOT NULL
), masked AS (
  SELECT t.economy, t.series, t.hidden, t.truth, c.year,
         CASE WHEN t.series <> 'ST.INT.ARVL' OR c.year <> t.hidden THEN c.arrivals END AS arrivals,
         CASE WHEN t.series <> 'ST.INT.RCPT.CD' OR c.year <> t.hidden THEN c.receipts END AS receipts
  FROM trials t JOIN cells c USING (economy)
), filled_a AS (
  SELECT * EXCLUDE (arrivals), coalesce(arrivals, receipts * (avg(arrivals) OVER w / nullif(avg(receipts) OVER w, 0))) AS arrivals
  FROM masked WINDOW w AS (PARTITION BY economy, series, hidden)
), filled AS (
  SELECT * EXCLUDE (receipts), coalesce(receipts, arrivals * (avg(receipts) OVER w / nullif(avg(arrivals) OVER w, 0))) AS receipts
  FROM filled_a WINDOW w AS (PARTITION BY economy, series, hidden)
), scored AS (
  SELECT economy, series, truth, CASE WHEN series = 'ST.INT.ARVL' THEN arrivals ELSE receipts END AS estimate
  FROM filled WHERE year = hidden
)
SELECT economy, series, count(*) AS observed, count(*) FILTER (truth <> 0 AND estimate IS NOT NULL) AS scored,
       avg(100 * abs(estimate - truth) / abs(truth)) FILTER (truth <> 0) AS error_pct
FROM scored GROUP BY economy, series
