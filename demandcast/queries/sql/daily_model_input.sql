SELECT * FROM (${daily_average}) JOIN (${weather_load}) USING (date) JOIN (${calendar}) USING (date)
