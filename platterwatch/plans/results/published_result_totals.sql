-- The messages of the full deployment, without their payloads, whose notation may vary.
SELECT topic, ts, vault_id::INTEGER AS vault_id, count AS total
FROM watched_statistics
WHERE feed = 'raw' AND origin = 'epoch'
UNION ALL
SELECT topic, ts, arg_min(vault_id, place)::INTEGER, sum(failures)::BIGINT
FROM ranked_peaks
WHERE feed = 'raw' AND origin = 'epoch' AND place <= 10
GROUP BY topic, ts
