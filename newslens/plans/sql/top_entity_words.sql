SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS count
FROM message_words
GROUP BY word
QUALIFY rank <= 100
