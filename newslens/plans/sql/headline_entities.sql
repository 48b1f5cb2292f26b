SELECT message_id, entities FROM messages
