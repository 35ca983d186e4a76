WITH RECURSIVE stays AS (SELECT DISTINCT serial_number, vault_id FROM disk_readings WHERE vault_id IS NOT NULL),
links AS (
    SELECT DISTINCT one.vault_id, other.vault_id AS linked
    FROM stays AS one JOIN stays AS other USING (serial_number)
    WHERE serial_number <> '' AND one.vault_id <> other.vault_id
),
reach AS (
    SELECT DISTINCT vault_id AS start, vault_id FROM stays
    UNION
    SELECT start, linked FROM reach JOIN links USING (vault_id)
)
SELECT start AS vault_id, min(reach.vault_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.vault_id = start) AS neighbours
FROM reach
GROUP BY start
