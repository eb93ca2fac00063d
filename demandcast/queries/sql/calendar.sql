SELECT d::DATE AS date, (isodow(d) - 1)::INT AS dow, day(d)::INT AS day, month(d)::INT AS month,
       year(d)::INT AS year, dayofyear(d)::INT AS doy, (isodow(d) >= 6)::INT AS is_weekend,
       (d::DATE IN (${rule_holidays}))::INT AS is_holiday
FROM generate_series(DATE '2012-01-01', DATE '2014-02-27', INTERVAL 1 DAY) AS t(d)
