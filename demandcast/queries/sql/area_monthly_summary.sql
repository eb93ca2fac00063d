SELECT area_id, year(date)::INT AS year, month(date)::INT AS month,
       EXACT_MEAN(consumption, 4)::DECIMAL(14,4) AS avg_consumption,
       EXACT_MEAN(mean_temp, 2)::DECIMAL(12,2) AS avg_temp, count(*) AS total_days
FROM (${area_daily_average}) JOIN (${area_weather_load}) USING (area_id, date)
GROUP BY 1, 2, 3
