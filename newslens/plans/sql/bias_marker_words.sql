WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY bias_rating) AS n,
           count(*) OVER () - count(*) OVER (PARTITION BY bias_rating) AS m
    FROM (SELECT DISTINCT heading, bias_rating FROM corpus_shards WHERE heading <> '' AND bias_rating <> '')
), counts AS (
    SELECT bias_rating, word, n, m, count(*) AS inside,
           (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS outside
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(heading), '[\p{L}\p{M}\p{N}]+'))) AS word FROM pairs)
    GROUP BY bias_rating, word, n, m
)
SELECT bias_rating, (row_number() OVER (PARTITION BY bias_rating ORDER BY lift DESC, word))::INT AS rank,
       word, inside, outside, lift
FROM (SELECT *, (inside + 1) * (m + 2) / ((outside + 1) * (n + 2)) AS lift FROM counts)
QUALIFY rank <= 20
