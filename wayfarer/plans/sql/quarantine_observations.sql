-- Log messages whose period gives no year in 2000-2020, once per message, with the reason.
WITH log_y AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year FROM observation_log
)
SELECT DISTINCT msg_id, economy, series, period, value, landed_at,
       CASE WHEN year IS NULL THEN 'unparsed' ELSE 'out_of_range' END AS reason
FROM log_y WHERE year IS NULL OR year NOT BETWEEN 2000 AND 2020
