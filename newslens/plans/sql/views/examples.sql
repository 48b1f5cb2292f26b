-- The examples of the three tasks.
SELECT 'bias' AS task, NULL AS split, bias_rating AS label, heading AS text FROM corpus_shards
UNION ALL
SELECT 'sentiment', NULL, sentiment, text FROM sentiment_examples
UNION ALL
SELECT 'category', split, label, text FROM category_examples
