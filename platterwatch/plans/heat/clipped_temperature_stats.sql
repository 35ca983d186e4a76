WITH RECURSIVE passes AS (
    SELECT ts, vault_id, list(degrees::HUGEINT) AS kept, count(*) AS readings, 0 AS pass
    FROM windowed_readings
    WHERE window_days = 3 AND vault_id IS NOT NULL AND degrees IS NOT NULL
    GROUP BY ts, vault_id
    UNION ALL
    SELECT ts, vault_id, remaining, readings, pass + 1
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) * (n - 1) <= 9 * n * (n * ss - s * s)] AS remaining
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS ss FROM passes)
    )
    WHERE len(remaining) < n
)
SELECT ts, vault_id, len(kept) AS count, list_avg(kept) AS mean_s194,
       coalesce(list_stddev_samp(kept), 'NaN'::DOUBLE) AS stddev_s194, readings - len(kept) AS removed, pass AS rounds
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY ts, vault_id)
