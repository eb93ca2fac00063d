SELECT area_id, date, EXACT_MEAN(kwhr, 4)::DECIMAL(14,4) AS consumption, count(*) AS n_households
FROM (${energy_load}) LEFT JOIN households USING (household_id)
GROUP BY area_id, date
