SELECT year, month, EXACT_MEAN(consumption, 4)::DECIMAL(7,4) AS avg_consumption,
       EXACT_MEAN(mean_temp, 2)::DECIMAL(12,2) AS avg_temp
FROM (${daily_model_input})
GROUP BY year, month
ORDER BY year, month
