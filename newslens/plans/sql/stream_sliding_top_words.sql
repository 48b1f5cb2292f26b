SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS rank,
       word, count(*) AS count
FROM (SELECT time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, word
      FROM message_words)
GROUP BY window_start, word
QUALIFY rank <= 10
