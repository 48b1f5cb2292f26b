SELECT text FROM pooled_texts
