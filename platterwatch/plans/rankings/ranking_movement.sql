WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vault_id ORDER BY event_date) AS days_ranked
    FROM daily_top_ten
    WHERE version = 'final'
)
SELECT today.event_date, today.place, today.vault_id, today.failures, yesterday.place AS previous_place,
       row_number() OVER (
           PARTITION BY today.vault_id, today.event_date - today.days_ranked::INTEGER ORDER BY today.event_date
       ) AS streak_days,
       today.days_ranked
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.vault_id = today.vault_id AND yesterday.event_date = today.event_date - 1
