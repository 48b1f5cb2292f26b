SELECT run_id, word, batch_no, count
FROM word_log
QUALIFY row_number() OVER (PARTITION BY run_id, word ORDER BY batch_no DESC, count DESC) = 1
