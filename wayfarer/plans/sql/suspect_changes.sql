-- Changes more than six median distances from the median change of their series and year.
WITH ext_long AS (
  SELECT economy, series, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([YR2000, YR2001, YR2002, YR2003, YR2004, YR2005, YR2006, YR2007, YR2008, YR2009, YR2010, YR2011, YR2012, YR2013, YR2014, YR2015, YR2016, YR2017, YR2018, YR2019, YR2020]) AS raw_value
  FROM indicator_extract WHERE series IN ('NY.GDP.MKTP.CD', 'ST.INT.RCPT.CD', 'ST.INT.ARVL', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
), ext_cells AS (
  SELECT economy, series, year, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value FROM ext_long
), vals AS (
  SELECT economy, series, year, avg(value) AS value FROM ext_cells WHERE value IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT n.economy, n.series, n.year, o.value AS previous_value, n.value, (n.value - o.value) / (n.value + o.value) AS change
  FROM vals n JOIN vals o ON o.economy = n.economy AND o.series = n.series AND o.year = n.year - 1
  WHERE n.value >= 0 AND o.value >= 0 AND n.value + o.value > 0
), typical AS (
  SELECT *, median(change) OVER (PARTITION BY series, year) AS typical_change FROM changes
), spreads AS (
  SELECT *, median(abs(change - typical_change)) OVER (PARTITION BY series, year) AS spread FROM typical
)
SELECT economy, series, year, previous_value, value, change, typical_change, (change - typical_change) / spread AS score
FROM spreads WHERE spread >= 1e-9 AND abs(change - typical_change) / spread > 6
