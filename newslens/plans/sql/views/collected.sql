-- The distinct headlines of both feeds.
SELECT source, title FROM listed_articles WHERE is_valid
UNION
SELECT source, title FROM posts WHERE forum = 'news' AND title IS NOT NULL
