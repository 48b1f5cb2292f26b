SELECT shard_id, count(*) AS total_rows,
       count(*) FILTER (coalesce(heading, '') = '') AS no_heading,
       count(*) FILTER (heading <> '' AND day IS NULL) AS bad_date,
       count(*) FILTER (heading <> '' AND day >= DATE '2024-07-01') AS after_cutoff,
       count(*) FILTER (heading <> '' AND day < DATE '2024-07-01') AS kept,
       count(*) FILTER (url <> '' AND first_shard_id < shard_id) AS seen_before
FROM (SELECT *, min(shard_id) OVER (PARTITION BY url) AS first_shard_id FROM corpus)
GROUP BY shard_id
