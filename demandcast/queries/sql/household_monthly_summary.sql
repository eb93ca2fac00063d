SELECT household_id, year, month, EXACT_MEAN(consumption, 4)::DECIMAL(14,4) AS avg_consumption,
       EXACT_MEAN(mean_temp, 2)::DECIMAL(12,2) AS avg_temp, count(*) AS total_days
FROM (${household_model_input})
GROUP BY household_id, year, month
