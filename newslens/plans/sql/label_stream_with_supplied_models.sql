SELECT message_id, sentiment, category, bias_rating, value FROM labelled_messages
