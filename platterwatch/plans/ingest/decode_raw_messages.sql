SELECT message_id, fields[1] AS date_text, fields[2] AS serial_number, fields[3] AS model, fields[4] AS failure,
       fields[5] AS vault_id, fields[13] AS s9_power_on_hours, fields[26] AS s194_temperature_celsius
FROM raw_records
WHERE len(fields) >= 26
