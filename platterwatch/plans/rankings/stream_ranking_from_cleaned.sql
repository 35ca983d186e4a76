SELECT topic, ts, place, vault_id::INTEGER AS vault_id, failures, disks
FROM ranked_peaks
WHERE feed = 'clean' AND origin = 'epoch' AND place <= 10
