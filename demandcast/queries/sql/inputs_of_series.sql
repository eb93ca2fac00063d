-- All feature columns, nulls included, for a relation `series` whose series differ in `series_key`.
SELECT series_key, date, value AS consumption, lead(value) OVER w AS y_next,
       lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 7) OVER w AS lag_7,
       avg(value) OVER (w ROWS 6 PRECEDING) AS rm_7,
       avg(value) OVER (w ROWS 13 PRECEDING) AS rm_14,
       avg(value) OVER (w ROWS 29 PRECEDING) AS rm_30,
       stddev_samp(value) OVER (w ROWS 6 PRECEDING) AS rs_7,
       stddev_samp(value) OVER (w ROWS 13 PRECEDING) AS rs_14,
       value - lag(value) OVER w AS delta_1,
       cloud_cover, sunshine, global_radiation, max_temp, mean_temp, min_temp, precipitation, pressure, snow_depth,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
FROM (SELECT * EXCLUDE (consumption), consumption::DOUBLE AS value FROM series)
WINDOW w AS (PARTITION BY series_key ORDER BY date)
