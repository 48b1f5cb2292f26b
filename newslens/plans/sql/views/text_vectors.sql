-- The mean vector of every distinct text that has a known word.
SELECT text, any_value(known_words)::INT AS known_words, list(mean ORDER BY place) AS embedding
FROM (
    SELECT text, place, count(*) AS known_words, avg(number::DOUBLE) AS mean
    FROM (
        SELECT text, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'))) AS token
        FROM (SELECT text FROM examples UNION SELECT text FROM messages UNION SELECT title FROM collected)
    )
    JOIN (SELECT token, unnest(vector) AS number, generate_subscripts(vector, 1) AS place FROM encoder_vocab)
        USING (token)
    GROUP BY text, place
)
GROUP BY text
