-- The backup lines with their parsed day, their publisher host and their rating as a number.
SELECT * EXCLUDE (written, bare),
       CASE
           WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?')
               THEN try_strptime(written[:10], '%Y-%m-%d')
           WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%m/%d/%Y')
           WHEN regexp_full_match(bare, '[A-Z][a-z]+ \d\d?, \d{4}') THEN try_strptime(bare, ['%B %d, %Y', '%b %d, %Y'])
       END::DATE AS day,
       coalesce(nullif(regexp_extract(url, '^(?:https?://)?(?:www\.)?([^/:]+)', 1), ''), 'user') AS host,
       list_position(['left', 'leaning left', 'center', 'leaning right', 'right'], bias_rating) - 3 AS score
FROM (
    SELECT *, trim(date_text, ' ') AS written, regexp_replace(written, '(\d)(st|nd|rd|th),', '\1,') AS bare
    FROM corpus_shards
)
