WITH gaps AS (
    SELECT source, sent_at, sent_at - lag(sent_at) OVER (PARTITION BY source ORDER BY sent_at) AS gap
    FROM messages
    WHERE source IS NOT NULL
)
SELECT source, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY source ORDER BY sent_at) AS session
      FROM gaps)
GROUP BY source, session
