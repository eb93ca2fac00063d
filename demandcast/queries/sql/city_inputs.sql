WITH series AS (SELECT 0 AS series_key, * FROM (${daily_model_input}))
SELECT * EXCLUDE (series_key) FROM (${inputs_of_series})
