-- The readable messages of the temperature result topics.
SELECT message_id, received_at, topic,
       (tree ->> 0)::BIGINT AS ts,
       (tree ->> 1)::INTEGER AS vault_id,
       (tree ->> 2)::BIGINT AS count,
       (tree ->> 3)::DOUBLE AS mean_s194,
       (tree ->> 4)::DOUBLE AS stddev_s194
FROM (SELECT *, CASE WHEN json_valid(payload) THEN json(payload) END AS tree FROM result_messages)
WHERE starts_with(topic, 'query1') AND regexp_full_match(tree, '\[(-?\d+,){3}[-+.eE\d]+,([-+.eE\d]+|NaN)\]')
