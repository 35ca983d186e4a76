-- Raw messages with their fields, which are null unless the payload is a JSON array of strings.
SELECT message_id, received_at, payload,
       CASE WHEN json_type(tree) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(tree, '$[*]'))
            THEN json_extract_string(tree, '$[*]') END AS fields
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS tree FROM raw_messages)
