SELECT * EXCLUDE (run_id, batch_no) FROM records
