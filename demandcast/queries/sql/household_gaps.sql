WITH days AS (
    SELECT *, count(kwhr) OVER (PARTITION BY household_id ORDER BY date) AS known_so_far,
           count(kwhr) OVER (PARTITION BY household_id) AS known
    FROM (${household_days})
)
SELECT household_id, min(date) AS gap_start, max(date) AS gap_end,
       count(*)::INT AS n_days, count(reported)::INT AS n_null_days
FROM days
WHERE kwhr IS NULL AND known_so_far BETWEEN 1 AND known - 1
GROUP BY household_id, known_so_far
