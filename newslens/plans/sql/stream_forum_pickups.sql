SELECT item_id, message_id, source, sent_at, posted_at
FROM posts
JOIN messages USING (source)
WHERE url IS NOT NULL AND title = text AND posted_at BETWEEN sent_at AND sent_at + INTERVAL 24 HOURS
