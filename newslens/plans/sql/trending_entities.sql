WITH daily AS (
    SELECT day, entity, count(*) AS mentions
    FROM (SELECT sent_at::DATE AS day, unnest(entities) AS entity FROM messages)
    GROUP BY day, entity
), compared AS (
    SELECT today.day, today.entity, today.mentions, coalesce(sum(earlier.mentions), 0)::BIGINT AS prior,
           7 * (today.mentions + 1) / (prior + 7) AS lift
    FROM daily AS today
    LEFT JOIN daily AS earlier ON earlier.entity = today.entity AND today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY today.day, today.entity, today.mentions
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY lift DESC, entity))::INT AS rank,
       entity, mentions, prior, lift
FROM compared
QUALIFY rank <= 10
