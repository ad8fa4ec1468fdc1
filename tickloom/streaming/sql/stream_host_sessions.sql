WITH marked AS (
  SELECT *, time > lag(time) OVER (PARTITION BY host ORDER BY time) + INTERVAL 25 MINUTE AS opens
  FROM host_data
  WHERE time IS NOT NULL AND host IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY time) AS number FROM marked
)
SELECT host, min(time) AS first_time, max(time) AS last_time, count(DISTINCT time) AS n_times,
  count(DISTINCT jid) AS n_jobs
FROM numbered
GROUP BY host, number
