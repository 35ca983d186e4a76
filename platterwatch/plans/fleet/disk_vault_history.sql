WITH kept AS (
    SELECT serial_number, event_time, vault_id
    FROM disk_readings
    WHERE serial_number IS NOT NULL AND event_time IS NOT NULL AND vault_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number, event_time ORDER BY received_at DESC, reading_id DESC) = 1
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY serial_number ORDER BY event_time)
           - row_number() OVER (PARTITION BY serial_number, vault_id ORDER BY event_time) AS stay
    FROM kept
)
SELECT serial_number, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY serial_number ORDER BY min(event_time)) AS valid_to,
       vault_id, count(*) AS readings
FROM numbered
GROUP BY serial_number, vault_id, stay
