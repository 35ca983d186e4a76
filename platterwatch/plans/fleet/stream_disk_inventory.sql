SELECT serial_number, min(event_time) AS first_seen, max(event_time) AS last_seen,
       arg_max(model, recency) AS model, arg_max(vault_id, recency) AS vault_id,
       arg_max(s9_power_on_hours, recency) AS s9_power_on_hours,
       arg_max(s194_temperature_celsius, recency) AS s194_temperature_celsius,
       min(event_time) FILTER (failure) AS failed_at
FROM (SELECT *, row_number() OVER (ORDER BY event_time, received_at, reading_id) AS recency FROM disk_readings)
WHERE serial_number IS NOT NULL AND event_time IS NOT NULL
GROUP BY serial_number
