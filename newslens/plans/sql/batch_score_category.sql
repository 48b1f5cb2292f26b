SELECT example_id, label, scores, list_position(scores, list_max(scores)) - 1 AS best_index,
       coalesce(prediction, 'General') AS prediction
FROM category_examples
LEFT JOIN (SELECT * FROM predictions WHERE task = 'category') USING (text)
