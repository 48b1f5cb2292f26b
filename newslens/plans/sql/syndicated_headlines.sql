SELECT text, count(DISTINCT source) AS sources, first(source ORDER BY sent_at, message_id) AS first_source,
       min(sent_at) AS first_at, max(picked_up_at) AS last_pickup_at
FROM (SELECT *, min(sent_at) OVER (PARTITION BY text, source) AS picked_up_at FROM messages)
WHERE source NOT IN ('key', 'user') AND regexp_matches(text, '[^\p{Z}\t-\r\x{85}]') AND NOT contains(text, '[Removed]')
GROUP BY text
HAVING sources >= 2
