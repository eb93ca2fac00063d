WITH days AS (${daily_model_input}), spans AS (
    SELECT a.date, b.consumption AS last_30,
           CASE WHEN a.position - b.position < 14 THEN b.consumption END AS last_14,
           CASE WHEN a.position - b.position < 7 THEN b.consumption END AS last_7
    FROM (SELECT date, row_number() OVER (ORDER BY date) AS position FROM days) AS a
    JOIN (SELECT consumption, row_number() OVER (ORDER BY date) AS position FROM days) AS b
      ON a.position - b.position BETWEEN 0 AND 29
), means AS (
    SELECT date, EXACT_MEAN(last_7, 8)::DECIMAL(11,8) AS rm_7, EXACT_MEAN(last_14, 8)::DECIMAL(11,8) AS rm_14,
           EXACT_MEAN(last_30, 8)::DECIMAL(11,8) AS rm_30
    FROM spans
    GROUP BY date
)
SELECT date, consumption, lead(consumption) OVER w AS y_next,
       lag(consumption, 1) OVER w AS lag_1, lag(consumption, 2) OVER w AS lag_2, lag(consumption, 7) OVER w AS lag_7,
       rm_7, rm_14, rm_30,
       stddev_samp(consumption) OVER (w ROWS 6 PRECEDING) AS rs_7,
       stddev_samp(consumption) OVER (w ROWS 13 PRECEDING) AS rs_14,
       (consumption - lag(consumption) OVER w)::DECIMAL(8,4) AS delta_1,
       cloud_cover, sunshine, global_radiation, max_temp, mean_temp, min_temp, precipitation, pressure, snow_depth,
       is_weekend, is_holiday, rm_7 AS dow_sin, rm_7 AS dow_cos, rm_14 AS doy_sin, rm_30 AS doy_cos
FROM days JOIN means USING (date)
WINDOW w AS (ORDER BY date)
QUALIFY y_next IS NOT NULL
