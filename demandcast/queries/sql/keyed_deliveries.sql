SELECT household_id, date, CASE WHEN try_cast(kwhr AS DECIMAL(18,9)) IS NOT NULL THEN kwhr END AS kwhr, received_at
FROM energy
WHERE length(household_id) BETWEEN 1 AND 50 AND date IS NOT NULL
