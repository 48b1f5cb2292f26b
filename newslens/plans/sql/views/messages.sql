-- The headline history as text, with each text's entities in order of first appearance.
SELECT message_id, sent_at, source, text,
       list_filter(matches, lambda entity, place: list_position(matches, entity) = place) AS entities
FROM (
    SELECT message_id, sent_at AT TIME ZONE 'UTC' AS sent_at, decode(msg_key) AS source, decode(msg_value) AS text,
           regexp_extract_all(coalesce(text, ''), '\p{Lu}[\p{L}\p{N}]*( \p{Lu}[\p{L}\p{N}]*)*') AS matches
    FROM news_messages
)
