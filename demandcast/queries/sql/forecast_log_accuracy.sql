SELECT forecaster, year(date)::INT AS year, month(date)::INT AS month,
       count(*) AS n_pairs, avg(abs(miss)) AS mae, avg(miss) AS bias,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN count(DISTINCT kwhr) = 1 THEN bool_and(miss = 0)::DOUBLE
            ELSE 1 - sum(miss * miss) / (count(*) * var_pop(kwhr)) END AS r2
FROM (${forecast_pairs})
GROUP BY 1, 2, 3
