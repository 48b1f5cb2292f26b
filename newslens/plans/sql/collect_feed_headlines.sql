SELECT DISTINCT source AS key, title AS value FROM listed_articles WHERE is_valid
