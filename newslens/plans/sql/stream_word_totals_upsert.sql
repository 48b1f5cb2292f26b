SELECT word, sum(count)::BIGINT AS total, count(*) AS runs, max(written_at) AS updated_at
FROM (SELECT word, max(count) AS count, max(written_at) AS written_at FROM word_log GROUP BY word, run_id)
GROUP BY word
