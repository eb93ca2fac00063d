WITH deliveries AS (
    SELECT household_id, date, (received_at::DATE - date)::INT AS delay,
           count(DISTINCT kwhr) FILTER (kwhr::VARCHAR NOT SIMILAR TO '-?(nan|inf)')
               OVER (PARTITION BY household_id, date) AS n_variants
    FROM energy
    WHERE household_id IS NOT NULL
)
SELECT household_id, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       count(DISTINCT date) FILTER (n_variants > 1) AS n_conflicts,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay, max(delay) AS max_delay
FROM deliveries
GROUP BY household_id
