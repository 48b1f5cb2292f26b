WITH firsts AS (
    SELECT first(poll_id ORDER BY fetched_at, response_id) AS poll_id
    FROM listed_articles
    WHERE is_valid
    GROUP BY source, title
)
SELECT poll_id,
       count(*) AS responses,
       count(*) FILTER ((page ->> 'status') IS DISTINCT FROM 'ok') AS failed,
       (SELECT count(*) FROM listed_articles WHERE poll_id = polled.poll_id) AS articles,
       (SELECT count(*) FROM listed_articles WHERE poll_id = polled.poll_id AND is_valid) AS valid,
       (SELECT count(*) FROM firsts WHERE poll_id = polled.poll_id) AS fresh
FROM feed_pages AS polled
GROUP BY poll_id
