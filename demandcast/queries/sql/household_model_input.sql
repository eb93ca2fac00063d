SELECT *
FROM (SELECT household_id, date, kwhr AS consumption FROM (${energy_load}))
JOIN (${weather_load}) USING (date)
JOIN (${calendar}) USING (date)
