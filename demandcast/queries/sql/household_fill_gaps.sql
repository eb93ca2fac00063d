WITH days AS (
    SELECT household_id, date, kwhr AS measured,
           avg(kwhr) OVER (PARTITION BY household_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS around
    FROM (${household_days})
)
SELECT household_id, date, coalesce(measured, around) AS kwhr,
       CASE WHEN measured IS NOT NULL THEN 'measured' WHEN around IS NOT NULL THEN 'filled' ELSE 'missing' END AS status
FROM days
