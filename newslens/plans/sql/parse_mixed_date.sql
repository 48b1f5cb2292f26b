SELECT date_text, count(*) AS articles, day AS date FROM corpus GROUP BY date_text, day
