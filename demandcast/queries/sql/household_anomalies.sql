WITH exact AS (
    SELECT household_id, date, kwhr::VARCHAR::DECIMAL(28,9) AS value FROM (${energy_load}) WHERE kwhr IS NOT NULL
), pairs AS (
    SELECT r.*, h.value AS earlier, count(*) OVER own AS n, quantile_disc(h.value, 0.5) OVER own AS middle
    FROM exact AS r JOIN exact AS h ON r.household_id = h.household_id AND r.date - h.date BETWEEN 1 AND 30
    WINDOW own AS (PARTITION BY r.household_id, r.date)
), judged AS (
    SELECT household_id, date, value, n, middle, quantile_disc(abs(earlier - middle), 0.5) AS spread
    FROM pairs WHERE n >= 14 GROUP BY ALL
)
SELECT household_id, date, value::DOUBLE AS kwhr, if(value > middle, 'high', 'low') AS kind, n::INT AS n_history,
       middle::DOUBLE AS median_kwhr, spread::DOUBLE AS spread_kwhr
FROM judged
WHERE abs(value - middle) > 6 * spread
