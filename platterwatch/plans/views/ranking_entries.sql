-- One row per entry of each readable message of the ranking result topics.
SELECT message_id, received_at, topic, ts, place::INTEGER AS place,
       (entry ->> 0)::INTEGER AS vault_id,
       (entry ->> 1)::BIGINT AS failures,
       json_array_length(entry, '$[2]') AS listed_disks,
       array_to_string(json_extract_string(entry, '$[2][*][*]'), ', ') AS disks
FROM (
    SELECT *, (tree ->> 0)::BIGINT AS ts,
           unnest(json_extract(tree, '$[1][*]')) AS entry,
           generate_subscripts(json_extract(tree, '$[1][*]'), 1) AS place
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN json(payload) END AS tree FROM result_messages)
    WHERE starts_with(topic, 'query2')
      AND regexp_full_match(
          regexp_replace(tree, '"([^"\\]|\\.)*"', 'S', 'g'),
          '\[-?\d+,\[(\[-?\d+,-?\d+,\[(\[S,S\],?)*\]\],?){1,10}\]\]'
      )
)
