SELECT entity, count(*) FILTER (score < 0) AS left_headlines, count(*) FILTER (score > 0) AS right_headlines,
       avg(tone) FILTER (score < 0) AS left_tone, avg(tone) FILTER (score > 0) AS right_tone,
       left_tone - right_tone AS gap
FROM (
    SELECT score, tone,
           unnest(list_distinct(regexp_extract_all(heading, '\p{Lu}[\p{L}\p{N}]*( \p{Lu}[\p{L}\p{N}]*)*'))) AS entity
    FROM labelled
    WHERE has_sentiment
)
GROUP BY entity
HAVING left_headlines > 0 AND right_headlines > 0
