SELECT household_id, date, kwhr, reason
FROM (${parsed_meter_text})
WHERE reason IS NOT NULL AND within_bounds IS NOT FALSE
