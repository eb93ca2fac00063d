WITH series AS (
    SELECT area_id AS series_key, * FROM (${area_daily_average}) JOIN (${area_weather_load}) USING (area_id, date)
)
SELECT series_key AS area_id, * EXCLUDE (series_key) FROM (${inputs_of_series}) WHERE COLUMNS(*) IS NOT NULL
