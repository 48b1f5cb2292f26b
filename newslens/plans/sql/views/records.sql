-- The processed topic, decoded.
SELECT message_id, run_id, batch_no, written_at AT TIME ZONE 'UTC' AS written_at,
       CASE WHEN record IS NULL THEN 'invalid'
            WHEN (record ->> 'word') IS NULL THEN 'headline' ELSE 'count' END AS kind,
       (record ->> 'source') AS source, (record ->> 'heading') AS heading,
       (record -> 'sentiment')::VARCHAR[] AS sentiment, (record ->> 'category') AS category,
       (record -> 'bias_rating')::VARCHAR[] AS bias_rating,
       (record ->> 'word') AS word, (record ->> 'count')::BIGINT AS count,
       CASE WHEN record IS NULL THEN payload END AS raw
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS record
    FROM processed_messages
)
