-- The panel built from the latest vintage of every log cell.
WITH log_y AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year FROM observation_log
), ranked AS (
  SELECT economy, series, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, released_at, landed_at, msg_id,
         row_number() OVER (PARTITION BY economy, series, year
                            ORDER BY released_at DESC, landed_at DESC, msg_id DESC) AS rn
  FROM log_y WHERE year IS NOT NULL
),
cells AS (
  SELECT economy, year,
         max(CASE WHEN series = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
         max(CASE WHEN series = 'NY.GDP.PCAP.CD' THEN value END) AS gdp_per_capita,
         max(CASE WHEN series = 'SP.POP.TOTL' THEN value END) AS population,
         max(CASE WHEN series = 'ST.INT.ARVL' THEN value END) AS arrivals,
         max(CASE WHEN series = 'ST.INT.RCPT.CD' THEN value END) AS receipts
  FROM ranked WHERE rn = 1 AND series IN ('NY.GDP.MKTP.CD', 'ST.INT.RCPT.CD', 'ST.INT.ARVL', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD') AND year BETWEEN 2000 AND 2020
  GROUP BY economy, year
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
