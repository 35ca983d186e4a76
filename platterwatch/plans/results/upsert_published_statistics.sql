SELECT topic, ts, vault_id, count, mean_s194, stddev_s194
FROM statistics_messages
QUALIFY row_number() OVER (PARTITION BY topic, ts, vault_id ORDER BY received_at DESC, message_id DESC) = 1
