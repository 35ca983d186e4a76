SELECT window_days, ts, vault_id, n AS disks, sorted[1] AS min_hours, sorted[(n + 3) // 4] AS p25_hours,
       sorted[(n + 1) // 2] AS p50_hours, sorted[(3 * n + 3) // 4] AS p75_hours, sorted[n] AS max_hours
FROM (
    SELECT window_days, ts, vault_id, count(*) AS n, list(age ORDER BY age) AS sorted
    FROM (
        SELECT window_days, ts, vault_id, serial_number, max(hours) AS age
        FROM windowed_readings
        WHERE vault_id IS NOT NULL AND serial_number IS NOT NULL AND hours IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
