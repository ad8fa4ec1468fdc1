WITH counted AS (
  SELECT time, 'sample' AS kind, NULL AS event FROM (SELECT DISTINCT * FROM host_data)
  UNION ALL SELECT submit_time, 'job', NULL FROM job_records
  UNION ALL SELECT submit_time, 'single', NULL FROM single_node_records
  UNION ALL SELECT time, 'joined', event FROM enriched
  UNION ALL SELECT time_block, 'written', NULL FROM wide
),
months AS (
  SELECT year(time)::INT AS year, month(time)::INT AS month,
    count(*) FILTER (kind = 'sample') AS n_samples, count(*) FILTER (kind = 'job') AS n_job_rows,
    count(*) FILTER (kind = 'single') AS n_single_node, count(*) FILTER (kind = 'joined') AS n_joined,
    string_agg(DISTINCT event, ',' ORDER BY event) AS metrics,
    count(*) FILTER (kind = 'written') AS n_written
  FROM counted
  WHERE time IS NOT NULL
  GROUP BY ALL
)
SELECT year, month,
  CASE
    WHEN n_samples = 0 THEN 'no_samples'
    WHEN n_job_rows = 0 THEN 'no_jobs'
    WHEN n_written = 0 THEN 'nothing_aligned'
    ELSE 'exported'
  END AS status,
  * EXCLUDE (year, month)
FROM months
