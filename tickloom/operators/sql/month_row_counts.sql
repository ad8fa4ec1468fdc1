WITH samples AS (
  SELECT date_trunc('month', time) AS period, count(*) AS n
  FROM (SELECT DISTINCT * FROM host_data)
  GROUP BY ALL
),
records AS (
  SELECT date_trunc('month', submit_time) AS period, count(*) AS n FROM job_records GROUP BY ALL
)
SELECT year(period)::INT AS year, month(period)::INT AS month, coalesce(samples.n, 0) AS n_samples,
  coalesce(records.n, 0) AS n_jobs, n_samples > 0 AND n_jobs > 0 AS has_data
FROM samples FULL JOIN records USING (period)
WHERE period IS NOT NULL
