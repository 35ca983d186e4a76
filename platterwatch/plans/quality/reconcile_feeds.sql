SELECT epoch_ms(event_ms)::DATE AS event_date,
       count(*) FILTER (clean_values IS NULL) AS raw_only,
       count(*) FILTER (raw_values IS NULL) AS clean_only,
       count(*) FILTER (raw_values = clean_values) AS agreeing,
       count(*) FILTER (raw_values <> clean_values) AS conflicting
FROM (
    SELECT event_ms,
           list_sort(list(DISTINCT reading) FILTER (feed = 'raw')) AS raw_values,
           list_sort(list(DISTINCT reading) FILTER (feed = 'clean')) AS clean_values
    FROM (SELECT *, struct_pack(model, failure, vault_id, degrees) AS reading FROM feed_readings)
    WHERE feed IN ('raw', 'clean')
    GROUP BY event_ms, serial_number
)
GROUP BY ALL
