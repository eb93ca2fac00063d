SELECT received_at::DATE AS arrival_date, count(*) AS n_rows,
       count(*) FILTER (household_id IS NULL OR date IS NULL OR kwhr IS NULL) AS n_incomplete,
       count(*) FILTER (received_at::DATE - date > 1) AS n_late,
       count(*) FILTER (received_at::DATE < date) AS n_future,
       max(received_at::DATE - date)::INT AS max_delay
FROM energy
WHERE received_at IS NOT NULL
GROUP BY 1
