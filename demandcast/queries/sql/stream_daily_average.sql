SELECT date, EXACT_MEAN(kwhr, 4)::DECIMAL(7,4) AS consumption, count(*) AS n_households, count(kwhr) AS n_values
FROM (${energy_load})
GROUP BY date
