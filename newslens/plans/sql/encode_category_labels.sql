SELECT example_id, split, label_id, text
FROM category_examples
LEFT JOIN (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id
    FROM category_examples
    WHERE split = 'train' AND label <> ''
    GROUP BY label
) USING (label)
