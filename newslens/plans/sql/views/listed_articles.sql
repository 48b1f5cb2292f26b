-- Every element of every response's article list.
SELECT response_id, poll_id, fetched_at, position::INT AS position,
       (article ->> 'url') AS url, (article ->> 'title') AS title, (article ->> 'publishedAt') AS published,
       CASE WHEN regexp_full_match(published, '\d{4}(-\d\d){2}T\d\d(:\d\d){2}Z')
            THEN try_strptime(published, '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
       coalesce(nullif(regexp_extract(url, '^(?:https?://)?(?:www\.)?([^/:]+)', 1), ''), 'user') AS source,
       url IS NOT NULL AND title IS NOT NULL AND NOT contains(title, '[Removed]') AS is_valid
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS article, generate_subscripts(elements, 1) AS position
    FROM (SELECT response_id, poll_id, fetched_at, json_extract(page, '$.articles[*]') AS elements FROM feed_pages)
)
