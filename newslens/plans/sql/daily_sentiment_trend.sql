SELECT DISTINCT category, day, count(*) OVER today AS headlines, avg(tone) OVER today AS net,
       avg(tone) OVER (PARTITION BY category ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS net_week
FROM labelled
WHERE category IS NOT NULL AND has_sentiment
WINDOW today AS (PARTITION BY category, day)
