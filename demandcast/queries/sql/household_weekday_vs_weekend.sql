SELECT household_id, if(isodow(date) >= 6, 'Weekend', 'Weekday') AS day_type,
       EXACT_MEAN(kwhr, 4)::DECIMAL(14,4) AS avg_consumption, count(*) AS total_days
FROM (${energy_load})
GROUP BY 1, 2
