WITH early AS (
    SELECT household_id, date, kwhr AS first_kwhr
    FROM (${keyed_deliveries})
    WHERE received_at < (date + 2)::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY household_id, date ORDER BY received_at DESC, kwhr DESC NULLS LAST) = 1
)
SELECT date, count(first_kwhr) AS n_first, count(kwhr) AS n_final,
       EXACT_MEAN(first_kwhr, 4)::DECIMAL(14,4) AS first_consumption,
       EXACT_MEAN(kwhr, 4)::DECIMAL(14,4) AS final_consumption,
       (final_consumption - first_consumption)::DECIMAL(15,4) AS revision
FROM (${energy_load}) LEFT JOIN early USING (household_id, date)
GROUP BY date
