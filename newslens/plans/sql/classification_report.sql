WITH judged AS (
    SELECT label, prediction FROM examples JOIN predictions USING (task, text) WHERE task = 'sentiment' AND label <> ''
), counts AS (
    SELECT name,
           (SELECT count(*) FROM judged WHERE label = name AND prediction = name) AS correct,
           (SELECT count(*) FROM judged WHERE prediction = name) AS predicted,
           (SELECT count(*) FROM judged WHERE label = name) AS support
    FROM (SELECT label AS name FROM judged UNION SELECT prediction FROM judged)
), classes AS (
    SELECT name, if(correct = 0, 0, correct / predicted) AS p, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f, support
    FROM counts
)
SELECT 'class' AS kind, name AS label, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'macro', '', coalesce(avg(p), 0), coalesce(avg(r), 0), coalesce(avg(f), 0), coalesce(sum(support), 0)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted', '', coalesce(weighted_avg(p, support), 0), coalesce(weighted_avg(r, support), 0),
       coalesce(weighted_avg(f, support), 0), coalesce(sum(support), 0)::BIGINT
FROM classes
