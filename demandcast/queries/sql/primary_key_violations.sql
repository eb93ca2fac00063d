WITH keys AS (
    SELECT 'energy' AS table_name, household_id, date::VARCHAR AS date_text,
           household_id IS NULL OR date IS NULL AS has_null
    FROM energy
    UNION ALL
    SELECT 'weather', NULL, date::VARCHAR, date IS NULL FROM weather
)
SELECT table_name, household_id, date_text, if(has_null, 'null_key', 'repeated_key') AS reason, count(*) AS n_rows
FROM keys
GROUP BY table_name, household_id, date_text, has_null
HAVING has_null OR count(*) > 1
