SELECT row_id, nullif(url, '') AS url, nullif(date_text, '') AS date, nullif(title, '') AS title,
       nullif(tags, '') AS tags, nullif(heading, '') AS heading, nullif(source, '') AS source,
       nullif(text, '') AS text, nullif(bias_rating, '') AS bias_rating
FROM corpus_shards
