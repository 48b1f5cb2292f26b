SELECT *, predicted_lean - rated_lean AS gap
FROM (SELECT source, count(score) AS headlines, avg(score) AS predicted_lean FROM labelled GROUP BY source)
JOIN (
    SELECT host AS source, count(score) AS articles, avg(score) AS rated_lean FROM corpus GROUP BY host
) USING (source)
WHERE source NOT IN ('key', 'user') AND headlines > 0 AND articles > 0
