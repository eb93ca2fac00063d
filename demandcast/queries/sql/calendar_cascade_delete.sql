SELECT household_id, date, consumption, y_next, lag_1, rm_7
FROM (${household_features}) ANTI JOIN (SELECT date FROM calendar_changes WHERE change_type = 'withdraw') USING (date)
