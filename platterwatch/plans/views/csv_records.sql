-- The fields of every CSV line but the headers.
SELECT line_id,
       [CASE WHEN token LIKE '"%"' THEN replace(token[2:-2], '""', '"') ELSE token END
        FOR token IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM csv_lines
WHERE line_no <> 1
