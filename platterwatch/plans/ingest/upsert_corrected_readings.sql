SELECT serial_number, event_time, reading_id, model, failure, vault_id, s194_temperature_celsius
FROM disk_readings
WHERE serial_number IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number, event_time ORDER BY received_at DESC, reading_id DESC) = 1
