SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(DISTINCT heading) DESC, source))::INT AS rank,
       source, count(DISTINCT heading) AS headlines
FROM labelled
WHERE category IS NOT NULL AND heading IS NOT NULL AND source NOT IN ('key', 'user')
GROUP BY category, source
QUALIFY rank <= 10
