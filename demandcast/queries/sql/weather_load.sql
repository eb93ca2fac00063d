WITH variants AS (
    SELECT DISTINCT try_strptime(w.date::VARCHAR, '%Y%m%d')::DATE AS date,
           CASE WHEN try_cast(COLUMNS(* EXCLUDE (date)) AS DECIMAL(18,9)) IS NOT NULL
                THEN COLUMNS(* EXCLUDE (date)) END
    FROM weather AS w
    WHERE w.date BETWEEN 20120101 AND 20140227
), loaded AS (
    SELECT * FROM variants WHERE date IS NOT NULL QUALIFY count(*) OVER (PARTITION BY date) = 1
)
SELECT * REPLACE (
    CASE WHEN date = DATE '2012-03-02'
         THEN (SELECT avg(cloud_cover) FROM loaded WHERE date IN (DATE '2012-03-01', DATE '2012-03-03'))
         ELSE cloud_cover END AS cloud_cover)
FROM loaded
