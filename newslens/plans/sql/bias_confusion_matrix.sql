SELECT label, prediction, count(*) AS examples, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM examples
JOIN predictions USING (task, text)
WHERE task = 'bias' AND label <> ''
GROUP BY label, prediction
