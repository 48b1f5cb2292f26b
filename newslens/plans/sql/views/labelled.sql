-- The headline records, with their first labels as sides and numbers.
SELECT *, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS tone,
       list_position(['left', 'leaning left', 'center', 'leaning right', 'right'], bias_rating) - 3 AS score
FROM (
    SELECT written_at, written_at::DATE AS day, source, heading, category,
           len(sentiment) > 0 AS has_sentiment, sentiment[1] AS sentiment, bias_rating[1] AS bias_rating
    FROM records
    WHERE kind = 'headline'
)
