SELECT * FROM (${city_inputs}) WHERE COLUMNS(*) IS NOT NULL
