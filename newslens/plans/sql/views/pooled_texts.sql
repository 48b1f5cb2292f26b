-- The distinct headings and story titles of the corpus.
SELECT heading AS text FROM corpus_shards WHERE heading <> ''
UNION
SELECT title FROM corpus_shards WHERE title <> ''
