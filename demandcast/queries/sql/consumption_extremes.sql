WITH daily AS (${daily_average}), marked AS (
    SELECT 'Highest' AS type, * FROM daily QUALIFY consumption = max(consumption) OVER ()
    UNION ALL
    SELECT 'Lowest' AS type, * FROM daily QUALIFY consumption = min(consumption) OVER ()
)
SELECT type, date, consumption AS avg_kwh, mean_temp, is_weekend, is_holiday
FROM marked JOIN (${weather_load}) USING (date) JOIN (${calendar}) USING (date)
ORDER BY avg_kwh DESC, type, date
