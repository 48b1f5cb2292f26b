SELECT date_trunc('hour', written_at) AS hour_start, category, bias_rating, count(*) AS headlines,
       count(*) FILTER (tone = 1) AS positive, count(*) FILTER (tone = -1) AS negative
FROM labelled
GROUP BY ALL
