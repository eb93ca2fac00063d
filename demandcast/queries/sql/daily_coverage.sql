SELECT date, count(*) AS n_households, count(kwhr) AS n_values,
       avg(kwhr) AS mean_kwhr, min(kwhr) AS min_kwhr, max(kwhr) AS max_kwhr,
       (count(kwhr) < 500)::INT AS is_thin,
       (date BETWEEN DATE '2012-01-01' AND DATE '2014-02-27')::INT AS in_calendar
FROM (${readings_of_any_date})
GROUP BY date
