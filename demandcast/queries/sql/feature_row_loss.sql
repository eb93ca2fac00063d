WITH inputs AS (SELECT *, row_number() OVER (ORDER BY date) AS position FROM (${city_inputs}))
SELECT date,
       CASE WHEN date NOT IN (SELECT date FROM (${daily_average})) THEN 'no_readings'
            WHEN position IS NULL THEN 'no_weather'
            WHEN position <= 7 THEN 'short_history'
            WHEN y_next IS NULL THEN 'no_target'
            WHEN cloud_cover + sunshine + global_radiation + max_temp + mean_temp + min_temp
                 + precipitation + pressure + snow_depth IS NULL THEN 'null_weather'
            WHEN consumption + lag_1 + lag_2 + lag_7 IS NULL THEN 'null_consumption'
            ELSE 'kept' END AS fate
FROM (${calendar}) LEFT JOIN inputs USING (date)
