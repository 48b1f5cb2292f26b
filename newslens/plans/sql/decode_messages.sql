SELECT message_id, sent_at, source, text FROM messages
