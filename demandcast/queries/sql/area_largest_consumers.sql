WITH totals AS (
    SELECT area_id, year(date)::INT AS year, month(date)::INT AS month, household_id,
           sum(kwhr::DECIMAL(28,9))::DECIMAL(28,9) AS total_kwhr, count(*) AS n_days
    FROM (${energy_load}) JOIN households USING (household_id)
    WHERE area_id IS NOT NULL AND kwhr IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, year, month,
       (row_number() OVER (PARTITION BY area_id, year, month ORDER BY total_kwhr DESC, household_id))::INT AS rank,
       household_id, total_kwhr, n_days
FROM totals
QUALIFY rank <= 10
