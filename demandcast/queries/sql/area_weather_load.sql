WITH variants AS (
    SELECT DISTINCT area_id, try_strptime(w.date::VARCHAR, '%Y%m%d')::DATE AS date,
           CASE WHEN try_cast(COLUMNS(* EXCLUDE (area_id, date)) AS DECIMAL(18,9)) IS NOT NULL
                THEN COLUMNS(* EXCLUDE (area_id, date)) END
    FROM area_weather AS w
    WHERE area_id IS NOT NULL AND w.date BETWEEN 20120101 AND 20140227
), loaded AS (
    SELECT * FROM variants WHERE date IS NOT NULL QUALIFY count(*) OVER (PARTITION BY area_id, date) = 1
), cells AS (
    SELECT *, coalesce(value, avg(value) OVER (
        PARTITION BY area_id, measure ORDER BY date
        RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY FOLLOWING)) AS filled
    FROM loaded UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (area_id, date))))
)
SELECT area_id, date,
       max(filled) FILTER (measure = 'cloud_cover') AS cloud_cover,
       max(filled) FILTER (measure = 'sunshine') AS sunshine,
       max(filled) FILTER (measure = 'global_radiation') AS global_radiation,
       max(filled) FILTER (measure = 'max_temp') AS max_temp,
       max(filled) FILTER (measure = 'mean_temp') AS mean_temp,
       max(filled) FILTER (measure = 'min_temp') AS min_temp,
       max(filled) FILTER (measure = 'precipitation') AS precipitation,
       max(filled) FILTER (measure = 'pressure') AS pressure,
       max(filled) FILTER (measure = 'snow_depth') AS snow_depth,
       (count(filled) - count(value))::INT AS n_filled
FROM cells
GROUP BY area_id, date
