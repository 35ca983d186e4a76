SELECT topic, ts, vault_id::INTEGER AS vault_id, count, mean_s194, stddev_s194,
       NULL::INTEGER AS place, NULL::VARCHAR AS failures
FROM watched_statistics
WHERE feed = 'csv' AND origin = 'epoch'
UNION ALL
SELECT topic, ts, vault_id::INTEGER, NULL, NULL, NULL, place, failures || ' (' || disks || ')'
FROM ranked_peaks
WHERE feed = 'csv' AND origin = 'epoch' AND place <= 10
