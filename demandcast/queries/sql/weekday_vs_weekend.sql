SELECT if(isodow(date) >= 6, 'Weekend', 'Weekday') AS day_type,
       EXACT_MEAN(consumption, 4)::DECIMAL(7,4) AS avg_consumption, count(*) AS total_days
FROM (${daily_average})
GROUP BY 1
ORDER BY 1
