-- One current value per economy, series and year of the log, with its vintage count.
WITH log_y AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year FROM observation_log
), ranked AS (
  SELECT economy, series, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, released_at, landed_at, msg_id,
         row_number() OVER (PARTITION BY economy, series, year
                            ORDER BY released_at DESC, landed_at DESC, msg_id DESC) AS rn
  FROM log_y WHERE year IS NOT NULL
),
counts AS (SELECT economy, series, year, count(DISTINCT msg_id) AS vintages FROM log_y WHERE year IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.economy, r.series, r.year, r.value, r.released_at, r.landed_at, r.msg_id, c.vintages
FROM ranked r JOIN counts c USING (economy, series, year) WHERE r.rn = 1
