-- What each ready-made model makes of each text that has a known word.
SELECT text, task, first(label ORDER BY score DESC, label) AS prediction, list(score ORDER BY label) AS scores
FROM (
    SELECT text, task, label, list_dot_product(embedding, weights::DOUBLE[]) + intercept AS score
    FROM (SELECT *, unnest((SELECT list(model) FROM supplied_models AS model), max_depth := 2) FROM text_vectors)
)
GROUP BY text, task
