SELECT household_id, as_of, forecast_date, method, y_pred FROM (${stream_next_day_forecast})
