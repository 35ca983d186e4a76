SELECT topic, ts, vault_id, count, mean_s194, stddev_s194
FROM statistics_messages
