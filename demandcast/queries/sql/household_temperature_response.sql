WITH fitted AS (
    SELECT household_id, count(*) AS n_days, count(DISTINCT mean_temp) AS n_temperatures,
           count(DISTINCT consumption) AS n_levels, min(consumption) AS level,
           regr_slope(consumption, mean_temp) AS b, regr_intercept(consumption, mean_temp) AS a,
           corr(consumption, mean_temp) AS r
    FROM (${household_model_input})
    WHERE consumption IS NOT NULL AND mean_temp IS NOT NULL
    GROUP BY household_id
)
SELECT household_id, n_days,
       CASE WHEN n_temperatures > 1 THEN if(n_levels > 1, b, 0) END AS slope,
       CASE WHEN n_temperatures > 1 THEN if(n_levels > 1, a, level) END AS intercept,
       CASE WHEN n_temperatures > 1 AND n_levels > 1 THEN r END AS correlation
FROM fitted
