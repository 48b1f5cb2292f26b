SELECT source, coalesce(category, 'General') AS category, sentiment, bias_rating, count(*) AS headlines
FROM collected
LEFT JOIN text_labels ON text = title
GROUP BY ALL
