-- Easter follows the Meeus/Jones/Butcher formula here, and Gauss's in the library.
WITH years AS (
    SELECT y::INT AS y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM range(2000, 2036) AS t(y)
), days AS (
    SELECT d::DATE AS date, easter, y, strftime(d, '%m-%d') AS md, isodow(d) AS weekday
    FROM range(DATE '2000-01-01', DATE '2036-01-01', INTERVAL 1 DAY) AS t(d)
    JOIN years ON y = year(d)
)
SELECT date FROM days
WHERE md IN ('01-01', '12-25', '12-26')
   OR date - easter IN (-2, 0, 1)
   OR (weekday = 1 AND md IN ('01-02', '01-03'))
   OR (weekday = 1 AND (md BETWEEN '05-01' AND '05-07' OR md BETWEEN '08-25' AND '08-31'))
   OR (weekday = 1 AND md BETWEEN '05-25' AND '05-31' AND y <> 2012)
   OR (weekday IN (1, 2) AND md IN ('12-27', '12-28'))
   OR date IN (DATE '2012-06-04', DATE '2012-06-05')
