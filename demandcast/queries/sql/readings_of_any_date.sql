SELECT household_id, date, kwhr, count(*) OVER (PARTITION BY household_id, date) AS n_deliveries
FROM (${keyed_deliveries})
QUALIFY row_number() OVER (
    PARTITION BY household_id, date ORDER BY received_at DESC NULLS LAST, kwhr DESC NULLS LAST) = 1
