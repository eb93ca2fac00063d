SELECT feature, position, count(*) AS n_rows,
       CASE WHEN min(value) < max(value) AND min(y_next) < max(y_next) THEN corr(value, y_next) END AS corr_next,
       CASE WHEN min(value) < max(value) AND min(y_delta) < max(y_delta) THEN corr(value, y_delta) END AS corr_delta
FROM (${household_input_cells})
WHERE role IN ('fit', 'validation')
GROUP BY feature, position
