SELECT task, count(*) AS examples, count(*) FILTER (label = prediction) AS correct,
       correct / count(*) AS accuracy, max(alike) / count(*) AS baseline
FROM (
    SELECT *, count(*) OVER (PARTITION BY task, label) AS alike
    FROM examples
    WHERE label <> '' AND text <> '' AND split IS DISTINCT FROM 'train'
)
LEFT JOIN predictions USING (task, text)
GROUP BY task
