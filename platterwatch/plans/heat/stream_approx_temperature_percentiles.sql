SELECT ts, vault_id, n AS count, sorted[(n * 50 + 99) // 100] AS p50_s194,
       sorted[(n * 95 + 99) // 100] AS p95_s194, sorted[(n * 99 + 99) // 100] AS p99_s194
FROM (
    SELECT ts, vault_id, count(*) AS n, list(degrees ORDER BY degrees) AS sorted
    FROM windowed_readings
    WHERE window_days = 3 AND vault_id IS NOT NULL AND degrees IS NOT NULL
    GROUP BY ALL
)
