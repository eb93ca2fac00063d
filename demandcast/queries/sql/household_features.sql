SELECT * FROM (${household_inputs}) WHERE COLUMNS(*) IS NOT NULL
