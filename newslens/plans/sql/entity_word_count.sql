SELECT word, count(*) AS count FROM message_words GROUP BY word
