-- Arrivals filled from receipts, then receipts from the filled arrivals, per economy and year.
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
), filled_a AS (
  SELECT economy, year, receipts,
         coalesce(arrivals, receipts * (avg(arrivals) OVER (PARTITION BY economy)
                                        / nullif(avg(receipts) OVER (PARTITION BY economy), 0))) AS arrivals
  FROM cells
)
SELECT economy, year, arrivals,
       coalesce(receipts, arrivals * (avg(receipts) OVER (PARTITION BY economy)
                                      / nullif(avg(arrivals) OVER (PARTITION BY economy), 0))) AS receipts
FROM filled_a
