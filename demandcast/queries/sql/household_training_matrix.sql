WITH cells AS (${household_input_cells}), scaler AS (
    SELECT position, avg(value) AS mean, if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
    FROM cells
    WHERE role IN ('fit', 'validation')
    GROUP BY position
)
SELECT household_id, date, role, list((value - mean) / scale ORDER BY position) AS features, y_next, y_delta
FROM cells JOIN scaler USING (position)
WHERE role <> 'warmup'
GROUP BY household_id, date, role, y_next, y_delta
