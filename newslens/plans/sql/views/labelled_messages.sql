-- Each message as the ready-made models label it. Patching an empty object leaves out the record's null fields.
SELECT message_id, sentiment, category, bias_rating,
       json_merge_patch('{}', to_json(struct_pack(source, heading, sentiment, category, bias_rating)))::VARCHAR AS value
FROM (
    SELECT message_id, source, text AS heading, coalesce(category, 'General') AS category,
           CASE WHEN sentiment IS NULL THEN [] ELSE [sentiment] END AS sentiment,
           CASE WHEN bias_rating IS NULL THEN [] ELSE [bias_rating] END AS bias_rating
    FROM messages
    LEFT JOIN text_labels USING (text)
)
