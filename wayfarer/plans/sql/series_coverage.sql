-- Years observed, first and last, per economy and panel series of the extract.
WITH c AS (
  SELECT economy, series, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([YR2000, YR2001, YR2002, YR2003, YR2004, YR2005, YR2006, YR2007, YR2008, YR2009, YR2010, YR2011, YR2012, YR2013, YR2014, YR2015, YR2016, YR2017, YR2018, YR2019, YR2020]) AS v
  FROM indicator_extract WHERE series IN ('NY.GDP.MKTP.CD', 'ST.INT.RCPT.CD', 'ST.INT.ARVL', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
), o AS (
  SELECT economy, series, year, count(CASE WHEN isnan(v) THEN NULL ELSE v END) AS n FROM c GROUP BY economy, series, year
)
SELECT economy, series,
       CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS observed_years,
       min(year) FILTER (WHERE n > 0) AS first_year,
       max(year) FILTER (WHERE n > 0) AS last_year,
       CAST(21 - count(*) FILTER (WHERE n > 0) AS INTEGER) AS missing_years
FROM o GROUP BY economy, series
