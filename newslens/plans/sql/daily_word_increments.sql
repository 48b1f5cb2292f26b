WITH rises AS (
    SELECT word, day, max(count) - coalesce(max(count) FILTER (written_at::DATE < day), 0) AS rise
    FROM (SELECT DISTINCT run_id, word, written_at::DATE AS day FROM word_log)
    JOIN word_log USING (run_id, word)
    WHERE written_at::DATE <= day
    GROUP BY run_id, word, day
)
SELECT word, day, sum(rise)::BIGINT AS mentions FROM rises GROUP BY word, day
