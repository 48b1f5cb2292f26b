SELECT concat_ws(',', if(grouping(category) = 0, 'category', NULL), if(grouping(bias_rating) = 0, 'bias_rating', NULL),
                 if(grouping(sentiment) = 0, 'sentiment', NULL)) AS grouped_by,
       category, bias_rating, sentiment, count(*) AS headlines, count(DISTINCT source) AS sources
FROM labelled
GROUP BY CUBE (category, bias_rating, sentiment)
HAVING count(*) > 0
