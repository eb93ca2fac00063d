WITH models AS (SELECT * FROM saved_models),
to_score AS (SELECT * FROM (${household_roles}) WHERE role = 'test'),
errors AS (
    SELECT model_id, household_id, y_next, abs(y_next - y_pred) AS miss, abs(y_delta) AS baseline_miss
    FROM (${scores_of_models})
), wins AS (
    SELECT model_id, household_id, avg(miss) < avg(baseline_miss) AS won FROM errors GROUP BY ALL
)
SELECT model_id, count(*) AS n_test, avg(miss) AS mae, avg(baseline_miss) AS baseline_mae,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN count(DISTINCT y_next) = 1 THEN bool_and(miss = 0)::DOUBLE
            ELSE 1 - sum(miss * miss) / (count(*) * var_pop(y_next)) END AS r2,
       count(DISTINCT household_id) FILTER (won) AS households_won,
       (row_number() OVER (ORDER BY avg(miss), model_id DESC))::INT AS rank
FROM errors JOIN wins USING (model_id, household_id)
GROUP BY model_id
