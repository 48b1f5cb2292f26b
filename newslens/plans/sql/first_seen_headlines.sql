SELECT min(message_id) AS message_id, source, text, arg_min(sent_at, message_id) AS sent_at, count(*) AS copies
FROM messages
WHERE text IS NOT NULL
GROUP BY source, text
