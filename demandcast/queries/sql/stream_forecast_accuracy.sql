SELECT forecaster, date AS target_date, count(*) AS n_pairs, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM (${forecast_pairs})
GROUP BY 1, 2
