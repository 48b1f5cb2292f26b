SELECT message_id, coalesce(known_words, 0) AS known_words, embedding FROM messages LEFT JOIN text_vectors USING (text)
