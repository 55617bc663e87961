-- Every message that was ever a cell's current one, with the time from which and until which it was.
WITH log_y AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year FROM observation_log
), msgs AS (
  SELECT DISTINCT economy, series, year, msg_id, released_at, landed_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM log_y WHERE year IS NOT NULL
), current_ones AS (
  SELECT * FROM msgs m WHERE NOT EXISTS (
    SELECT 1 FROM msgs o WHERE o.economy = m.economy AND o.series = m.series AND o.year = m.year AND o.landed_at <= m.landed_at
      AND (o.released_at > m.released_at OR (o.released_at = m.released_at AND (o.landed_at > m.landed_at OR (o.landed_at = m.landed_at AND o.msg_id > m.msg_id)))))
)
SELECT economy, series, year, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY economy, series, year ORDER BY landed_at) AS valid_to, value, released_at, msg_id
FROM current_ones
