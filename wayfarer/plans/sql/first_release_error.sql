-- First published figures against the current ones, per economy and series.
WITH log_y AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year FROM observation_log
), msgs AS (
  SELECT DISTINCT economy, series, year, msg_id, released_at, landed_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM log_y WHERE year IS NOT NULL
), firsts AS (
  SELECT * FROM msgs WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY economy, series, year ORDER BY released_at, landed_at, msg_id) = 1
), lasts AS (
  SELECT * FROM msgs
  QUALIFY row_number() OVER (PARTITION BY economy, series, year ORDER BY released_at DESC, landed_at DESC, msg_id DESC) = 1
), cells AS (
  SELECT l.economy, l.series, f.value AS first, l.value AS now,
         f.value <> 0 AND l.value IS NOT NULL AND f.msg_id <> l.msg_id AS compared
  FROM lasts l LEFT JOIN firsts f USING (economy, series, year)
)
SELECT economy, series, count(*) FILTER (compared) AS compared, count(*) FILTER (first IS NOT NULL AND now IS NULL) AS withdrawn,
       avg(100 * (now - first) / abs(first)) FILTER (compared) AS bias_pct,
       avg(abs(100 * (now - first) / abs(first))) FILTER (compared) AS error_pct
FROM cells GROUP BY ALL
