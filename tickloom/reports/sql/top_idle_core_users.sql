WITH per_job AS (
  SELECT jid, username, submit_time, ncores * (run_seconds / 3600) AS reserved,
    avg(least(100, greatest(0, value))) AS busy
  FROM jobs_that_ran JOIN readings USING (jid)
  WHERE username IS NOT NULL AND ncores > 0 AND event = 'cpuuser'
    AND start_time <= time AND time < end_time
  GROUP BY ALL
),
per_user AS (
  SELECT year(submit_time)::INT AS year, month(submit_time)::INT AS month, username,
    count(*) AS n_jobs, sum(reserved) AS core_hours,
    sum(reserved * (1 - busy / 100)) AS idle_core_hours
  FROM per_job
  GROUP BY ALL
)
SELECT year, month,
  row_number() OVER (
    PARTITION BY year, month ORDER BY round(idle_core_hours, 6) DESC, username
  )::INT AS place,
  username, n_jobs, core_hours, idle_core_hours
FROM per_user
QUALIFY place <= 10
