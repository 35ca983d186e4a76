SELECT event_ms AS timestamp, serial_number, model, failure, vault_id::INTEGER AS vault_id,
       degrees AS s194_temperature_celsius
FROM feed_readings
WHERE feed = 'raw'
