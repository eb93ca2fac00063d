SELECT household_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM energy
WHERE household_id IS NOT NULL
GROUP BY household_id
QUALIFY estimated_rows > 0.015 * total_rows
