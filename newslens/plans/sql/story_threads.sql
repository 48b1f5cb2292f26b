WITH RECURSIVE citations AS (
    SELECT DISTINCT title, url FROM corpus_shards WHERE title <> '' AND url <> ''
), reached AS (
    SELECT title, min(row_id) AS origin FROM corpus_shards WHERE title <> '' GROUP BY title
    UNION
    SELECT other.title, origin
    FROM reached
    JOIN citations AS own USING (title)
    JOIN citations AS other USING (url)
)
SELECT title, min(origin) AS thread_id, count(*) OVER (PARTITION BY min(origin)) AS stories FROM reached GROUP BY title
