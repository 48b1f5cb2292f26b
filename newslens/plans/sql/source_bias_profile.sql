SELECT source,
       count(*) FILTER (score = -2) AS n_left, count(*) FILTER (score = -1) AS n_leaning_left,
       count(*) FILTER (score = 0) AS n_center,
       count(*) FILTER (score = 1) AS n_leaning_right, count(*) FILTER (score = 2) AS n_right,
       avg(score) AS lean, first(bias_rating ORDER BY alike DESC, bias_rating) AS main_rating
FROM (SELECT *, count(*) OVER (PARTITION BY source, bias_rating) AS alike FROM labelled)
WHERE source IS NOT NULL AND score IS NOT NULL
GROUP BY source
