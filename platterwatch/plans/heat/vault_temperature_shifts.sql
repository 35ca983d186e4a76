WITH daily AS (
    SELECT vault_id, event_date, count(*) AS n, sum(degrees) AS total
    FROM dated_readings
    WHERE event_time IS NOT NULL AND vault_id IS NOT NULL AND degrees IS NOT NULL
    GROUP BY ALL
)
SELECT today.vault_id, today.event_date, today.total / today.n AS mean_s194,
       sum(past.total) / sum(past.n) AS baseline_s194,
       coalesce((today.total - 5 * today.n) * sum(past.n) >= sum(past.total) * today.n, false) AS alert
FROM daily AS today
LEFT JOIN daily AS past ON past.vault_id = today.vault_id AND today.event_date - past.event_date BETWEEN 1 AND 7
GROUP BY today.vault_id, today.event_date, today.total, today.n
