-- Every distinct period label with its year and row count.
SELECT period, CASE WHEN regexp_full_match(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(period, 'YR', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END AS year, count(*) AS rows FROM observation_log GROUP BY period
