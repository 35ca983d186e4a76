SELECT event_ms AS timestamp, serial_number, model, failure, vault_id::INTEGER AS vault_id,
       degrees AS s194_temperature_celsius, feed, count(*) OVER same_reading AS copies
FROM feed_readings
WHERE feed <> 'archive'
WINDOW same_reading AS (PARTITION BY serial_number, event_ms)
QUALIFY row_number() OVER (
    same_reading ORDER BY list_position(['csv', 'raw', 'clean'], feed), received_at DESC, id DESC
) = 1
