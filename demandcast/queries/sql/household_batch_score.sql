WITH models AS (${newest_model}), to_score AS (${household_features})
SELECT household_id, date, consumption, y_next, y_pred FROM (${scores_of_models})
