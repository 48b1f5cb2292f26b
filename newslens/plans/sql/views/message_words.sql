-- One row per occurrence of a word inside a message's entities.
SELECT sent_at, unnest(regexp_extract_all(regexp_replace(lower(entity), '[^a-z0-9 ]', '', 'g'), '[^ ]+')) AS word
FROM (SELECT sent_at, unnest(entities) AS entity FROM messages)
