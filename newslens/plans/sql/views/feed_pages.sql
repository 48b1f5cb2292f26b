-- Each feed response once, with its body as a JSON object, or null if it is none.
SELECT DISTINCT response_id, poll_id, fetched_at,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS page
FROM feed_responses
