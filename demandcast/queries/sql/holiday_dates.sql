WITH ruled AS (${rule_holidays}), kept AS (
    (SELECT date FROM ruled UNION SELECT date FROM calendar_changes WHERE change_type = 'add_holiday')
    EXCEPT SELECT date FROM calendar_changes WHERE change_type = 'remove_holiday'
)
SELECT date, CASE WHEN date IN (SELECT date FROM ruled) THEN 'rule' ELSE 'added' END AS origin,
       (isodow(date) - 1)::INT AS dow
FROM kept
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2035-12-31'
