SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_rows,
       count(DISTINCT household_id) AS n_households, count(kwhr) AS n_values,
       sum(kwhr::DECIMAL(28,9))::DECIMAL(28,9) AS total_kwhr, if(min(date) < DATE '2013-01-01', 1, 2) AS loaded_in_run
FROM (${energy_load})
GROUP BY 1, 2
