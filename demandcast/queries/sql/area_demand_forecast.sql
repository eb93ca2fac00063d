SELECT area_id, date, count(*) AS n_households,
       sum(y_pred) AS predicted_kwhr, sum(y_next) AS actual_kwhr, sum(consumption) AS baseline_kwhr
FROM (${household_batch_score}) LEFT JOIN households USING (household_id)
GROUP BY area_id, date
