-- Every log row's msg_id and value, NaN as NULL.
SELECT msg_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM observation_log
