-- Each forum item once, with the host of its link.
SELECT DISTINCT item_id, posted_at AT TIME ZONE 'UTC' AS posted_at, forum, url, title,
       coalesce(nullif(regexp_extract(url, '^(?:https?://)?(?:www\.)?([^/:]+)', 1), ''), 'user') AS source
FROM forum_posts
