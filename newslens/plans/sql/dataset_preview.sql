SELECT example_id, sentiment, CASE WHEN length(text) > 50 THEN substring(text, 1, 47) || '...' ELSE text END AS preview
FROM sentiment_examples
ORDER BY example_id
LIMIT 20
