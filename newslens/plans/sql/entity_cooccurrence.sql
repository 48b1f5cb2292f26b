WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS texts
    FROM (SELECT DISTINCT text, unnest(entities) AS entity FROM messages)
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT text) FROM messages) / (a.texts * b.texts) AS lift
FROM mentions AS a
JOIN mentions AS b ON a.text = b.text AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.texts, b.texts
HAVING together >= 2
