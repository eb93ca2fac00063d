SELECT household_id, date, row_index, role FROM (${household_roles})
