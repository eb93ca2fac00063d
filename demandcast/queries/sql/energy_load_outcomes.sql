WITH judged AS (
    SELECT CASE WHEN date IS NULL THEN 'bad_date'
                WHEN coalesce(household_id, '') = '' THEN 'missing_id'
                WHEN length(household_id) > 50 THEN 'long_id'
                WHEN date NOT BETWEEN DATE '2012-01-01' AND DATE '2014-02-27' THEN 'outside_calendar'
                WHEN row_number() OVER (PARTITION BY household_id, date) > 1 THEN 'superseded'
                ELSE 'loaded' END AS outcome
    FROM energy
)
SELECT outcome, count(*) AS n_rows FROM judged GROUP BY outcome
