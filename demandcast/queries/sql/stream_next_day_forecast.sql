WITH latest AS (
    SELECT * EXCLUDE (y_next) FROM (${household_inputs}) QUALIFY date = max(date) OVER (PARTITION BY household_id)
), models AS (${newest_model}), to_score AS (SELECT * FROM latest WHERE COLUMNS(*) IS NOT NULL)
SELECT household_id, date AS as_of, date + 1 AS forecast_date, consumption, lag_7, rm_30,
       if(by_model IS NULL, 'persistence', 'model') AS method, coalesce(by_model, consumption) AS y_pred
FROM latest LEFT JOIN (SELECT household_id, y_pred AS by_model FROM (${scores_of_models})) USING (household_id)
