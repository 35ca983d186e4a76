-- The usable messages of the cleaned topic.
SELECT *
FROM (
    SELECT message_id, received_at,
           try_cast(tree ->> 'timestamp' AS BIGINT) AS event_ms,
           tree ->> 'serial_number' AS serial_number,
           tree ->> 'model' AS model,
           (tree ->> 'failure') = 'true' AS failure,
           try_cast(tree ->> 'vault_id' AS INTEGER) AS vault_id,
           try_cast(tree ->> 's194_temperature_celsius' AS INTEGER) AS degrees
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS tree FROM clean_messages)
    WHERE json_type(tree, 'timestamp') LIKE '%BIGINT'
      AND json_type(tree, 'serial_number') = 'VARCHAR'
      AND json_type(tree, 'model') = 'VARCHAR'
      AND json_type(tree, 'failure') = 'BOOLEAN'
      AND json_type(tree, 'vault_id') LIKE '%BIGINT'
      AND json_type(tree, 's194_temperature_celsius') LIKE '%BIGINT'
)
WHERE event_ms IS NOT NULL AND vault_id IS NOT NULL AND degrees IS NOT NULL
