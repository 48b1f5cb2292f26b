SELECT message_id, regexp_extract_all(coalesce(text, ''), '[\p{L}\p{M}\p{N}]+|[^\p{Z}\t-\r\x{85}]') AS tokens
FROM messages
