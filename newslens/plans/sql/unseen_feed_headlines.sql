SELECT source, title AS text FROM listed_articles WHERE is_valid
EXCEPT
SELECT source, text FROM messages
