SELECT 'energy' AS table_name, household_id, date::VARCHAR AS date_text
FROM energy
WHERE date NOT BETWEEN DATE '2012-01-01' AND DATE '2014-02-27'
UNION ALL
SELECT 'weather', NULL, date::VARCHAR
FROM weather
WHERE date IS NOT NULL
  AND (date NOT BETWEEN 20120101 AND 20140227 OR try_strptime(date::VARCHAR, '%Y%m%d') IS NULL)
