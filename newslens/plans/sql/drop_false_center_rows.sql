SELECT row_id, url, heading, bias_rating
FROM corpus_shards
QUALIFY bias_rating IS DISTINCT FROM 'center'
     OR count(*) FILTER (bias_rating = 'left') OVER (PARTITION BY url, date_text, title, heading, source, text) = 0
