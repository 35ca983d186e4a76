SELECT to_json(fields)::VARCHAR AS payload, len(fields)::INTEGER AS field_count,
       array_to_string(fields, '|') AS joined_fields
FROM judged_records
WHERE feed = 'csv' AND event_us IS NOT NULL
