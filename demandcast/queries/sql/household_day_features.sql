SELECT household_id, date, kwhr AS consumption, lead(kwhr) OVER w AS y_next,
       lag(kwhr, 1) OVER w AS lag_1, lag(kwhr, 2) OVER w AS lag_2, lag(kwhr, 7) OVER w AS lag_7,
       avg(kwhr) OVER (w ROWS 6 PRECEDING) AS rm_7,
       avg(kwhr) OVER (w ROWS 13 PRECEDING) AS rm_14,
       avg(kwhr) OVER (w ROWS 29 PRECEDING) AS rm_30,
       stddev_samp(kwhr) OVER (w ROWS 6 PRECEDING) AS rs_7,
       stddev_samp(kwhr) OVER (w ROWS 13 PRECEDING) AS rs_14,
       kwhr - lag(kwhr) OVER w AS delta_1,
       (count(kwhr) OVER (w ROWS 29 PRECEDING))::INT AS n_30
FROM (${household_days})
WINDOW w AS (PARTITION BY household_id ORDER BY date)
QUALIFY reported = 1
