SELECT response_id, feed_responses.fetched_at AT TIME ZONE 'UTC' AS fetched_at, position, url, title, published_at
FROM listed_articles
JOIN feed_responses USING (response_id)
