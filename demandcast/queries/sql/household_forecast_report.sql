WITH latest AS (
    SELECT * FROM (${household_batch_score})
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY date DESC) <= 200
)
SELECT household_id, date, (row_number() OVER (PARTITION BY household_id ORDER BY date))::INT AS position,
       y_next AS actual, y_pred AS predicted, avg(abs(y_next - y_pred)) OVER (PARTITION BY household_id) AS mae
FROM latest
