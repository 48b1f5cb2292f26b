WITH monthly AS (
    SELECT source, month, first(bias_rating ORDER BY n DESC, bias_rating) AS bias_rating, sum(n) AS articles
    FROM (
        SELECT source, date_trunc('month', day)::DATE AS month, bias_rating, count(*) AS n
        FROM corpus
        WHERE day IS NOT NULL AND source <> '' AND bias_rating <> ''
        GROUP BY ALL
    )
    GROUP BY source, month
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY month)
              - row_number() OVER (PARTITION BY source, bias_rating ORDER BY month) AS island
    FROM monthly
)
SELECT source, min(month) AS valid_from, lead(min(month)) OVER (PARTITION BY source ORDER BY min(month)) AS valid_to,
       bias_rating, sum(articles)::BIGINT AS articles
FROM islands
GROUP BY source, bias_rating, island
