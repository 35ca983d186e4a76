SELECT model, field_no::INTEGER AS field_no, count(*) AS present, count(*) FILTER (text = '') AS empty_values,
       count(number) AS numeric_values, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT *, CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS number
    FROM (
        SELECT model, generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS text
        FROM judged_records
        WHERE feed = 'csv' AND reason IS NULL
    )
)
WHERE field_no >= 5
GROUP BY ALL
