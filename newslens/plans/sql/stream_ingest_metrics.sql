SELECT count(*) AS messages, count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       max(sent_at) AT TIME ZONE 'UTC' AS newest_sent_at
FROM news_messages
