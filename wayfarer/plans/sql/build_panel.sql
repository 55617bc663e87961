-- The economy-year panel rebuilt from the wide extract and the economy dimension.
WITH ext_long AS (
  SELECT economy, series, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([YR2000, YR2001, YR2002, YR2003, YR2004, YR2005, YR2006, YR2007, YR2008, YR2009, YR2010, YR2011, YR2012, YR2013, YR2014, YR2015, YR2016, YR2017, YR2018, YR2019, YR2020]) AS raw_value
  FROM indicator_extract WHERE series IN ('NY.GDP.MKTP.CD', 'ST.INT.RCPT.CD', 'ST.INT.ARVL', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
), ext_cells AS (
  SELECT economy, series, year, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value FROM ext_long
), cells AS (
  SELECT economy, year,
         avg(CASE WHEN series = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
         avg(CASE WHEN series = 'NY.GDP.PCAP.CD' THEN value END) AS gdp_per_capita,
         avg(CASE WHEN series = 'SP.POP.TOTL' THEN value END) AS population,
         avg(CASE WHEN series = 'ST.INT.ARVL' THEN value END) AS arrivals,
         avg(CASE WHEN series = 'ST.INT.RCPT.CD' THEN value END) AS receipts
  FROM ext_cells WHERE value IS NOT NULL GROUP BY economy, year
), filled_a AS (
  SELECT economy, year, gdp, gdp_per_capita, population, receipts,
         coalesce(arrivals, receipts * (avg(arrivals) OVER (PARTITION BY economy)
                                        / nullif(avg(receipts) OVER (PARTITION BY economy), 0))) AS arrivals
  FROM cells
), filled AS (
  SELECT economy, year, gdp, gdp_per_capita, population, arrivals,
         coalesce(receipts, arrivals * (avg(receipts) OVER (PARTITION BY economy)
                                        / nullif(avg(arrivals) OVER (PARTITION BY economy), 0))) AS receipts
  FROM filled_a
), panel AS (
  SELECT f.economy AS country_code, f.year, f.gdp, f.gdp_per_capita, f.population, f.arrivals, f.receipts,
         f.receipts / nullif(f.arrivals, 0) AS rcpt_per_arvl,
         f.receipts / nullif(f.gdp, 0) * 100.0 AS rcpt_per_gdp,
         f.arrivals / nullif(f.population, 0) AS arvl_per_pop,
         e.name AS country_name, e.incomeLevel AS income_level
  FROM filled f LEFT JOIN economies e ON f.economy = e.id
  WHERE (f.gdp IS NOT NULL OR f.gdp_per_capita IS NOT NULL OR f.population IS NOT NULL
         OR f.arrivals IS NOT NULL OR f.receipts IS NOT NULL)
    AND e.incomeLevel IS NOT NULL AND e.incomeLevel <> ''
)
SELECT country_code, year, gdp, gdp_per_capita, population, arrivals, receipts, rcpt_per_arvl, rcpt_per_gdp, arvl_per_pop, country_name, income_level FROM panel
