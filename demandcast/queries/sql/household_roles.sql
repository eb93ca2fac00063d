WITH features AS (SELECT household_id AS series_key, * FROM (${household_features}))
SELECT * FROM (${roles_of_features})
