WITH rebuilt AS (
    SELECT date, EXACT_MEAN(kwhr, 4)::DECIMAL(7,4) AS consumption FROM (${energy_merge_corrections}) GROUP BY date
)
SELECT date, consumption, previous, (consumption IS DISTINCT FROM previous)::INT AS is_changed
FROM rebuilt LEFT JOIN (SELECT date, consumption AS previous FROM (${daily_average})) USING (date)
