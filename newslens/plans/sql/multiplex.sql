SELECT value FROM labelled_messages
UNION ALL
SELECT json_object('word', word, 'count', count(*))::VARCHAR FROM message_words GROUP BY word
