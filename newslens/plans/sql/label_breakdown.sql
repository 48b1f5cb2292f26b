SELECT dimension, value, count(*) AS headlines, count(*) / (SELECT count(*) FROM labelled) AS share
FROM (
    SELECT unnest(['source', 'bias_rating', 'sentiment', 'category']) AS dimension,
           unnest([source, bias_rating, sentiment, category]) AS value
    FROM labelled
)
GROUP BY dimension, value
