SELECT message_id, run_id, batch_no, written_at, written_at::DATE AS day, kind, payload
FROM (
    SELECT r.*, payload
    FROM records r JOIN processed_messages USING (message_id)
    QUALIFY r.written_at = min(r.written_at) OVER (PARTITION BY r.run_id, r.batch_no, payload)
)
QUALIFY kind <> 'count'
    OR row_number() OVER (PARTITION BY run_id, word, day ORDER BY count DESC NULLS LAST, message_id) = 1
