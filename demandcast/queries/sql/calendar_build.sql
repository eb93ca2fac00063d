SELECT *, (date IN (SELECT date FROM (${holiday_dates})))::INT AS is_holiday_revised FROM (${calendar})
