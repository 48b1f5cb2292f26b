SELECT response_id, 0 AS position,
       CASE WHEN page IS NULL THEN 'unreadable'
            WHEN (page ->> 'status') = 'error' THEN 'error' ELSE 'no_list' END AS reason
FROM feed_pages
WHERE (page ->> 'articles') IS NULL
UNION ALL
SELECT response_id, position, CASE WHEN title IS NULL THEN 'no_title' WHEN url IS NULL THEN 'no_url' ELSE 'removed' END
FROM listed_articles
WHERE NOT is_valid
