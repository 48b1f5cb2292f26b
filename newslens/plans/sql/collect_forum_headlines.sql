SELECT source AS key, title AS value FROM posts WHERE forum = 'news' AND title IS NOT NULL
