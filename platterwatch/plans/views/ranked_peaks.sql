-- Every failing vault's worst day, with its place, for each feed and window.
SELECT *,
       row_number() OVER (
           PARTITION BY feed, origin, window_days, ts ORDER BY failures DESC, peak_date, vault_id
       )::INTEGER AS place
FROM (
    SELECT *
    FROM (
        SELECT feed, origin, window_days, 'query2' || suffix AS topic, ts, vault_id,
               epoch_ms(event_ms)::DATE AS peak_date,
               count(*) AS failures,
               array_to_string(flatten(list_sort(list(DISTINCT [model, serial_number]))), ', ') AS disks
        FROM feed_windows
        WHERE failure
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (
        PARTITION BY feed, origin, window_days, ts, vault_id ORDER BY failures DESC, peak_date
    ) = 1
)
