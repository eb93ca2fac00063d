WITH winners AS (
    SELECT household_id, date, correction_id, change_type,
           CASE WHEN try_cast(kwhr AS DECIMAL(18,9)) IS NOT NULL THEN kwhr END AS corrected
    FROM energy_corrections
    WHERE change_type IN ('set', 'delete') AND length(household_id) BETWEEN 1 AND 50
      AND date BETWEEN DATE '2012-01-01' AND DATE '2014-02-27'
    QUALIFY row_number() OVER (
        PARTITION BY household_id, date ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
)
SELECT household_id, date, if(change_type = 'set', corrected, kwhr) AS kwhr, correction_id
FROM (${energy_load}) FULL JOIN winners USING (household_id, date)
WHERE change_type IS DISTINCT FROM 'delete'
