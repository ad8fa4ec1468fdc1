SELECT jid, username, ngpus, count(*) AS n_readings, count(*) FILTER (value < 5) AS n_idle,
  ngpus * (run_seconds / 3600) * n_idle / n_readings AS idle_gpu_hours
FROM jobs_that_ran JOIN readings USING (jid)
WHERE ngpus > 0 AND event = 'gpu_usage' AND start_time <= time AND time < end_time
GROUP BY jid, username, ngpus, run_seconds
HAVING n_readings >= 3 AND 5 * n_idle >= 4 * n_readings
