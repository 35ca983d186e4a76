WITH RECURSIVE means AS (
    SELECT vault_id, event_date, avg(degrees) AS mean
    FROM dated_readings
    WHERE event_time IS NOT NULL AND vault_id IS NOT NULL AND degrees IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT one.vault_id, other.vault_id AS linked
    FROM means AS one JOIN means AS other USING (event_date)
    GROUP BY one.vault_id, other.vault_id
    HAVING count(*) >= 14 AND min(one.mean) < max(one.mean) AND min(other.mean) < max(other.mean)
       AND corr(one.mean, other.mean) >= 0.9
),
reach AS (
    SELECT DISTINCT vault_id AS start, vault_id FROM means
    UNION
    SELECT start, linked FROM reach JOIN links USING (vault_id)
)
SELECT start AS vault_id, min(reach.vault_id) AS zone_id, count(*) AS zone_size
FROM reach
GROUP BY start
