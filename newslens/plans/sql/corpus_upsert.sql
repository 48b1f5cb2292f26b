SELECT title, url, row_id, heading, source, text, bias_rating,
       min(shard_id) OVER (PARTITION BY title, url) AS first_shard_id
FROM corpus_shards
WHERE title <> '' AND url <> ''
QUALIFY row_number() OVER (PARTITION BY title, url ORDER BY shard_id DESC, row_id DESC) = 1
