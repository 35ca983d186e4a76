SELECT message_id, event_ms AS timestamp, serial_number, model, failure, vault_id,
       degrees AS s194_temperature_celsius
FROM cleaned_readings
