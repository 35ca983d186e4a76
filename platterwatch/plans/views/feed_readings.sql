-- The clean readings of all four inputs, told apart by feed.
SELECT feed, id, received_at, floor(event_us / 1000)::BIGINT AS event_ms,
       serial_number, model, failure, vault_id, degrees
FROM judged_records
WHERE reason IS NULL
UNION ALL
SELECT 'clean', message_id, received_at, event_ms, serial_number, model, failure, vault_id, degrees
FROM cleaned_readings
UNION ALL
SELECT 'archive', reading_id, received_at, event_ms, serial_number, model, failure, vault_id, degrees
FROM complete_readings
