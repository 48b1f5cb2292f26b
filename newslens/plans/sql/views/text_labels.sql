-- The three predictions of each text that has a known word.
SELECT text,
       max(prediction) FILTER (task = 'sentiment') AS sentiment,
       max(prediction) FILTER (task = 'category') AS category,
       max(prediction) FILTER (task = 'bias') AS bias_rating
FROM predictions
GROUP BY text
