-- The count records.
SELECT run_id, batch_no, written_at, word, count FROM records WHERE word IS NOT NULL AND count IS NOT NULL
