-- The panel series of the extract as one row per economy, series and year, NULL cells kept.
WITH ext_long AS (
  SELECT economy, series, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([YR2000, YR2001, YR2002, YR2003, YR2004, YR2005, YR2006, YR2007, YR2008, YR2009, YR2010, YR2011, YR2012, YR2013, YR2014, YR2015, YR2016, YR2017, YR2018, YR2019, YR2020]) AS raw_value
  FROM indicator_extract WHERE series IN ('NY.GDP.MKTP.CD', 'ST.INT.RCPT.CD', 'ST.INT.ARVL', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
), ext_cells AS (
  SELECT economy, series, year, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value FROM ext_long
)
SELECT economy, series, year, value FROM ext_cells
