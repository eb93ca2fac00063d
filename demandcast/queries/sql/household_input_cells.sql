-- One row per household feature row and input.
SELECT household_id, date, role, y_next, y_delta, unnest(${input_vector}) AS value,
       unnest((${input_names})) AS feature, unnest(range(1, 24))::INT AS position
FROM (${household_roles})
