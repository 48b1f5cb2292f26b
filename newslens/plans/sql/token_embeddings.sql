SELECT row_id, position::INT AS position, token, token_id IS NOT NULL AS known,
       coalesce(vector, (SELECT vector FROM encoder_vocab WHERE token = '[UNK]')) AS vector
FROM (
    SELECT row_id, lower(unnest(tokens)) AS token, generate_subscripts(tokens, 1) AS position
    FROM (
        SELECT row_id, regexp_extract_all(heading, '[\p{L}\p{M}\p{N}]+|[^\p{Z}\t-\r\x{85}]') AS tokens
        FROM corpus_shards
    )
)
LEFT JOIN encoder_vocab USING (token)
