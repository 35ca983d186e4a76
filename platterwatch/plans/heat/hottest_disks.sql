SELECT ts, vault_id,
       row_number() OVER (PARTITION BY ts, vault_id ORDER BY degrees DESC, serial_number)::INTEGER AS place,
       serial_number, degrees AS max_s194, event_time AS peak_time
FROM (
    SELECT *
    FROM windowed_readings
    WHERE window_days = 3 AND vault_id IS NOT NULL AND serial_number IS NOT NULL AND degrees IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts, vault_id, serial_number ORDER BY degrees DESC, event_time) = 1
)
QUALIFY place <= 10
