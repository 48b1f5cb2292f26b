SELECT title,
       count(DISTINCT source) FILTER (score < 0) AS left_outlets,
       count(DISTINCT source) FILTER (score = 0) AS center_outlets,
       count(DISTINCT source) FILTER (score > 0) AS right_outlets,
       CASE
           WHEN left_outlets = 0 AND right_outlets > 0 THEN 'left'
           WHEN right_outlets = 0 AND left_outlets > 0 THEN 'right'
           ELSE 'none'
       END AS blind_spot
FROM corpus
WHERE score IS NOT NULL AND title <> '' AND source <> ''
GROUP BY title
