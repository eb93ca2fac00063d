SELECT household_id, count(*) AS n_test, avg(abs(y_delta)) AS mae,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN count(DISTINCT y_next) = 1 THEN bool_and(y_delta = 0)::DOUBLE
            ELSE 1 - sum(y_delta * y_delta) / (count(*) * var_pop(y_next)) END AS r2
FROM (${household_roles})
WHERE role = 'test'
GROUP BY household_id
