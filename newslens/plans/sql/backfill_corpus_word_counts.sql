WITH corpus_words AS (
    SELECT unnest(regexp_extract_all(regexp_replace(lower(entity), '[^a-z0-9 ]', '', 'g'), '[^ ]+')) AS word
    FROM (
        SELECT unnest(list_distinct(regexp_extract_all(text, '\p{Lu}[\p{L}\p{N}]*( \p{Lu}[\p{L}\p{N}]*)*'))) AS entity
        FROM pooled_texts
    )
)
SELECT word, count(*) AS count, count(*) FILTER (from_corpus) AS backfilled
FROM (SELECT word, false AS from_corpus FROM message_words UNION ALL SELECT word, true FROM corpus_words)
GROUP BY word
