SELECT *
FROM (
    SELECT CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z?)?')
                 AND fields[1] NOT LIKE '0000%'
                THEN floor(epoch_us(try_cast(fields[1] AS TIMESTAMP)) / 1000)::BIGINT END AS timestamp,
           CASE WHEN regexp_full_match(fields[2], '[A-Z0-9_-]+\n?') THEN fields[2]
                ELSE nullif(upper(regexp_extract(fields[2], '^[ \t\r\n]*([\w-]+)[ \t\r\n]*$', 1)), '')
           END AS serial_number,
           CASE WHEN regexp_full_match(model, '[A-Za-z0-9 _.-]+\n?') THEN model END AS model,
           CASE WHEN lower(fields[4]) IN ('true', 'false') THEN lower(fields[4]) = 'true'
                ELSE try_cast(regexp_extract(fields[4], '^ *([+-]?\d+) *(\.0+)?$', 1) AS INTEGER) <> 0 END AS failure,
           try_cast(regexp_extract(fields[5], '^ *([+-]?\d+) *(\.0+)?$', 1) AS INTEGER) AS vault_id,
           coalesce(degrees, try_cast(regexp_extract(fields[26], '^ *([+-]?\d+),\d\d?$', 1) AS INTEGER))
               AS s194_temperature_celsius
    FROM judged_records
    WHERE feed = 'raw' AND reason IS NOT NULL
)
WHERE COLUMNS(*) IS NOT NULL
