-- Rankings as report rows: those of the result topics, and those of the CSV exports.
SELECT input, topic, ts,
       vaults[1] AS vault_id1, cells[1] AS failures1,
       vaults[2] AS vault_id2, cells[2] AS failures2,
       vaults[3] AS vault_id3, cells[3] AS failures3,
       vaults[4] AS vault_id4, cells[4] AS failures4,
       vaults[5] AS vault_id5, cells[5] AS failures5,
       vaults[6] AS vault_id6, cells[6] AS failures6,
       vaults[7] AS vault_id7, cells[7] AS failures7,
       vaults[8] AS vault_id8, cells[8] AS failures8,
       vaults[9] AS vault_id9, cells[9] AS failures9,
       vaults[10] AS vault_id10, cells[10] AS failures10
FROM (
    SELECT input, topic, ts,
           list(vault_id::INTEGER ORDER BY place) AS vaults,
           list(failures || ' (' || disks || ')' ORDER BY place) AS cells
    FROM (
        SELECT 'topics' AS input, message_id, topic, ts, place, vault_id, failures, disks FROM ranking_entries
        UNION ALL
        SELECT 'csv', 0, topic, ts, place, vault_id, failures, disks
        FROM ranked_peaks
        WHERE feed = 'csv' AND origin = 'epoch'
    )
    GROUP BY input, message_id, topic, ts
)
