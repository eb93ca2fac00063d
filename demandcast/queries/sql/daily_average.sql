SELECT date, consumption FROM (${stream_daily_average})
