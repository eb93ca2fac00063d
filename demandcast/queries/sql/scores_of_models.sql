-- The forecast `y_pred` of each row of `models` for each row of `to_score`.
WITH units AS MATERIALIZED (
    SELECT model_id, scaler_mean, scaler_scale, b1, b2, w3, b3,
           [list_position(names, name) FOR name IN feature_names] AS places,
           [[w1[64 * i + j] FOR i IN range(23)] FOR j IN range(1, 65)] AS first_units,
           [[w2[32 * i + j] FOR i IN range(64)] FOR j IN range(1, 33)] AS second_units
    FROM (SELECT *, (${input_names}) AS names FROM models)
), scaled AS MATERIALIZED (
    SELECT model_id, household_id, date,
           [(x[places[i]] - scaler_mean[i]) / if(scaler_scale[i] = 0, 1, scaler_scale[i]) FOR i IN range(1, 24)] AS z
    FROM (SELECT household_id, date, ${input_vector} AS x, unnest((SELECT list(model_id) FROM units)) AS model_id
          FROM to_score)
    JOIN units USING (model_id)
), first_layer AS MATERIALIZED (
    SELECT model_id, household_id, date,
           [greatest(0, list_dot_product(z, first_units[j]) + b1[j]) FOR j IN range(1, 65)] AS h1
    FROM scaled JOIN units USING (model_id)
), changes AS (
    SELECT model_id, household_id, date,
           list_dot_product([greatest(0, list_dot_product(h1, second_units[j]) + b2[j]) FOR j IN range(1, 33)], w3)
               + b3 AS change
    FROM first_layer JOIN units USING (model_id)
)
SELECT * EXCLUDE (change), consumption + change AS y_pred FROM to_score JOIN changes USING (household_id, date)
