WITH series AS (SELECT household_id AS series_key, * FROM (${household_model_input}))
SELECT series_key AS household_id, * EXCLUDE (series_key) FROM (${inputs_of_series})
