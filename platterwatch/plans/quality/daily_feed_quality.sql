SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_date,
       count(*) AS messages,
       count(*) FILTER (reason IS NULL) AS valid,
       count(*) FILTER (reason IS NULL AND copy > 1) AS resent,
       count(*) FILTER (reason IS NULL AND failure) AS valid_failures,
       count(*) FILTER (reason IS NOT NULL AND len(fields) >= 26 AND failure) AS lost_failures
FROM (
    SELECT *, row_number() OVER (PARTITION BY reason, fields[1], fields[2] ORDER BY received_at, id) AS copy
    FROM judged_records
    WHERE feed = 'raw'
)
GROUP BY ALL
