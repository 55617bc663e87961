-- Per release day: cells published, new, changed and unchanged.
WITH log_y AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year,
         DATE '1970-01-01' + CAST(floor(epoch(released_at) / 86400) AS INTEGER) AS release
  FROM observation_log
), ranked AS (
  SELECT economy, series, year, release, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         row_number() OVER (PARTITION BY economy, series, year, release
                            ORDER BY released_at DESC, landed_at DESC, msg_id DESC) AS rn
  FROM log_y WHERE year IS NOT NULL
), f AS (
  SELECT release,
         row_number() OVER (PARTITION BY economy, series, year ORDER BY release) = 1 AS is_new,
         value IS DISTINCT FROM lag(value) OVER (PARTITION BY economy, series, year ORDER BY release) AS diff
  FROM ranked WHERE rn = 1
)
SELECT release, count(*) AS cells,
       CAST(sum(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS new_cells,
       CAST(sum(CASE WHEN NOT is_new AND diff THEN 1 ELSE 0 END) AS BIGINT) AS changed_cells,
       CAST(sum(CASE WHEN NOT is_new AND NOT diff THEN 1 ELSE 0 END) AS BIGINT) AS unchanged_cells
FROM f GROUP BY release
