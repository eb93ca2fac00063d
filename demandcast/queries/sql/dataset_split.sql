WITH features AS (SELECT 0 AS series_key, * FROM (${model_features}))
SELECT date, row_index, role, y_delta FROM (${roles_of_features})
