SELECT year, month,
       CASE WHEN is_holiday = 1 THEN 'Holiday' WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS n_rows, avg(abs(y_pred - y_next)) AS mae, avg(y_pred - y_next) AS bias,
       avg(abs(consumption - y_next)) AS baseline_mae
FROM (${household_batch_score}) AS scored JOIN (${calendar}) AS days ON days.date = scored.date + 1
GROUP BY 1, 2, 3
