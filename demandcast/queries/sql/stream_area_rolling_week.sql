WITH spread AS (
    SELECT area_id, kwhr, date + unnest(range(7))::INT AS week_end
    FROM (${energy_load}) JOIN households USING (household_id)
    WHERE area_id IS NOT NULL AND kwhr IS NOT NULL
)
SELECT area_id, week_end, count(*) AS n_values, avg(kwhr) AS mean_kwhr, max(kwhr) AS peak_kwhr
FROM spread
GROUP BY area_id, week_end
