SELECT source, title AS text FROM listed_articles JOIN feed_responses USING (response_id) WHERE is_valid
UNION ALL
SELECT source, title FROM posts JOIN forum_posts USING (item_id, forum, title) WHERE forum = 'news'
