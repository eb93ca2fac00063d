SELECT household_id, feature, count(*) AS n_rows, avg(value) AS mean,
       if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
FROM (${household_input_cells})
WHERE role IN ('fit', 'validation')
GROUP BY household_id, feature
