SELECT 'id_too_long' AS rule, household_id, date, length(household_id)::DOUBLE AS observed
FROM energy
WHERE length(household_id) > 50
UNION ALL
SELECT 'mean_overflow', NULL, date, avg(kwhr)
FROM energy
WHERE date IS NOT NULL AND try_cast(kwhr AS DECIMAL(18,9)) IS NOT NULL
GROUP BY date
HAVING abs(avg(kwhr)) >= 999.99995
