SELECT id AS message_id, reason, payload
FROM judged_records
WHERE feed = 'raw' AND reason IS NOT NULL
