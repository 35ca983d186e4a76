-- Each day's ranking of the archive: the first version, as of the day's end, and the final one.
SELECT *, row_number() OVER (PARTITION BY version, event_date ORDER BY failures DESC, vault_id)::INTEGER AS place
FROM (
    SELECT version, event_date, vault_id, count(*) AS failures
    FROM complete_readings, (VALUES ('first'), ('final')) AS versions (version)
    WHERE failure AND (version = 'final' OR arrival_date <= event_date)
    GROUP BY ALL
)
QUALIFY place <= 10
