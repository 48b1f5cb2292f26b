WITH daily AS (
    SELECT dimension, day, label, count(*) AS n
    FROM (
        SELECT day, unnest(['sentiment', 'category', 'bias_rating']) AS dimension,
               unnest([sentiment, category, bias_rating]) AS label
        FROM labelled
    )
    WHERE label IS NOT NULL
    GROUP BY ALL
), mixes AS (
    SELECT dimension, days.day, label,
           sum(if(daily.day = days.day, n, 0)) AS today, sum(if(daily.day < days.day, n, 0)) AS earlier
    FROM (SELECT DISTINCT dimension, day FROM daily) AS days
    JOIN daily USING (dimension)
    WHERE days.day - daily.day BETWEEN 0 AND 7
    GROUP BY ALL
)
SELECT dimension, day, headlines, prior_headlines, sum(abs(today / headlines - earlier / prior_headlines)) / 2 AS drift
FROM (
    SELECT *, (sum(today) OVER same_day)::BIGINT AS headlines, (sum(earlier) OVER same_day)::BIGINT AS prior_headlines
    FROM mixes
    WINDOW same_day AS (PARTITION BY dimension, day)
)
WHERE prior_headlines > 0
GROUP BY ALL
