-- Raw and CSV records, typed, with the first rule that each breaks.
SELECT *,
       CASE WHEN fields IS NULL THEN 'not_array'
            WHEN len(fields) < 26 THEN 'too_short'
            WHEN event_us IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(serial_number, '[A-Z0-9_-]+\n?') THEN 'bad_serial'
            WHEN NOT regexp_full_match(model, '[A-Za-z0-9 _.-]+\n?') THEN 'bad_model'
            WHEN '' IN (fields[4], fields[5], fields[26]) THEN 'missing_field'
            WHEN failure IS NULL OR vault_id IS NULL OR degrees IS NULL THEN 'bad_number' END AS reason
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}')
                 AND fields[1] NOT LIKE '0000%'
                THEN epoch_us(try_cast(fields[1] AS TIMESTAMP)) END AS event_us,
           fields[2] AS serial_number,
           fields[3] AS model,
           try_cast(regexp_extract(fields[4], '^ *([+-]?\d+) *$', 1) AS INTEGER) <> 0 AS failure,
           try_cast(regexp_extract(fields[5], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS vault_id,
           try_cast(regexp_extract(fields[26], '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS degrees
    FROM (
        SELECT 'raw' AS feed, message_id AS id, received_at, payload, fields FROM raw_records
        UNION ALL
        SELECT 'csv', line_id, NULL, NULL, fields FROM csv_records
    )
)
