SELECT household_id, date, kwhr FROM (${stream_energy_upsert})
