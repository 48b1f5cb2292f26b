SELECT message_id, source, text, sent_at
FROM messages
WHERE text IS NOT NULL
WINDOW copies AS (PARTITION BY source, text ORDER BY sent_at, message_id)
QUALIFY coalesce(sent_at - lag(sent_at) OVER copies > INTERVAL 24 HOURS, true)
