WITH readings AS (${energy_load}), marked AS (
    SELECT 'Highest' AS type, * FROM readings QUALIFY kwhr = max(kwhr) OVER (PARTITION BY household_id)
    UNION ALL
    SELECT 'Lowest' AS type, * FROM readings QUALIFY kwhr = min(kwhr) OVER (PARTITION BY household_id)
)
SELECT household_id, type, date, kwhr, mean_temp, is_weekend, is_holiday
FROM marked JOIN (${weather_load}) USING (date) JOIN (${calendar}) USING (date)
