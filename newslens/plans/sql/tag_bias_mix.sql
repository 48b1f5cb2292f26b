SELECT quoted[2:-2] AS tag, bias_rating, count(DISTINCT url) AS articles,
       count(DISTINCT url) / sum(count(DISTINCT url)) OVER (PARTITION BY quoted[2:-2]) AS share
FROM (
    SELECT url, bias_rating, unnest(regexp_extract_all(tags, $$'[^']*'|"[^"]*"$$)) AS quoted
    FROM corpus_shards
    WHERE url <> '' AND bias_rating <> ''
      AND regexp_full_match(tags, $$\s*\[\s*('[^']*'|"[^"]*")(\s*,\s*('[^']*'|"[^"]*"))*\s*\]\s*$$)
)
GROUP BY quoted[2:-2], bias_rating
