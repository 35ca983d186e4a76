SELECT topic, ts, place, vault_id, failures, disks
FROM ranking_entries
QUALIFY rank() OVER (PARTITION BY topic, ts ORDER BY received_at DESC, message_id DESC) = 1
