WITH standing AS (
    SELECT forecaster, household_id, target_date AS date, predicted
    FROM forecast_log
    WHERE forecaster IS NOT NULL AND try_cast(predicted AS DECIMAL(18,9)) IS NOT NULL
      AND issued_at < target_date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY forecaster, household_id, target_date ORDER BY issued_at DESC, predicted DESC) = 1
)
SELECT forecaster, date, kwhr, predicted - kwhr AS miss
FROM standing JOIN (${energy_load}) USING (household_id, date)
WHERE kwhr IS NOT NULL
