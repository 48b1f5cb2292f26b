WITH RECURSIVE carried AS (
    SELECT *
    FROM (SELECT DISTINCT source, text FROM messages WHERE source NOT IN ('key', 'user') AND text IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY text) >= 2
), ratings AS (
    SELECT host AS source, avg(score + 3) AS rating FROM corpus WHERE score IS NOT NULL GROUP BY host
), leans AS (
    SELECT 0 AS step, source, rating AS lean FROM (SELECT DISTINCT source FROM carried) LEFT JOIN ratings USING (source)
    UNION ALL
    SELECT step + 1, source, coalesce(rating, avg(value))
    FROM (SELECT step, text, avg(lean) AS value FROM leans JOIN carried USING (source) WHERE step < 10 GROUP BY ALL)
    JOIN carried USING (text)
    LEFT JOIN ratings USING (source)
    GROUP BY step, source, rating
)
SELECT source, source IN (SELECT source FROM ratings) AS rated, lean FROM leans WHERE step = 10
