WITH texts AS (
    SELECT nullif(t.household_id, '') AS household_id, nullif(t.date, '') AS date, nullif(t.kwhr, '') AS kwhr
    FROM energy_text AS t
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                THEN try_cast(trim(date) AS TIMESTAMP) END AS moment,
           CASE WHEN regexp_full_match(kwhr, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND abs(try_cast(kwhr AS DOUBLE)) < 1e9
                THEN try_cast(kwhr AS DOUBLE) END AS value
    FROM texts
    WHERE coalesce(household_id, date, kwhr) IS NOT NULL
)
SELECT *, moment > TIMESTAMP '2011-12-31' AND moment < TIMESTAMP '2014-02-28' AS within_bounds,
       CASE WHEN moment IS NULL THEN 'bad_date'
            WHEN household_id IS NULL THEN 'missing_id'
            WHEN length(household_id) > 50 THEN 'long_id'
            WHEN moment < TIMESTAMP '2012-01-01' THEN 'outside_calendar'
            WHEN kwhr IS NOT NULL AND value IS NULL THEN 'bad_number' END AS reason
FROM parsed
