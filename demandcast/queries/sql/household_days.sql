-- Every day from a household's first reading to its last.
WITH readings AS (${energy_load}), spans AS (
    SELECT household_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM readings
    GROUP BY household_id
)
SELECT * FROM spans LEFT JOIN (SELECT *, 1 AS reported FROM readings) USING (household_id, date)
