SELECT *, (sum(examples) OVER (PARTITION BY dataset))::BIGINT AS dataset_size,
       (row_number() OVER (PARTITION BY dataset ORDER BY examples DESC, label))::INT AS rank
FROM (
    SELECT concat_ws('_', task, split) AS dataset, label, count(*) AS examples
    FROM examples
    WHERE label <> '' AND text <> ''
    GROUP BY ALL
)
