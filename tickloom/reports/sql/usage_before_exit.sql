WITH per_job AS (
  SELECT jid, exitcode, event,
    ((epoch_us(end_time) - epoch_us(time)) // 600000000 * 10)::INT AS minutes_before,
    avg(value) AS value
  FROM readings JOIN export_events USING (event) JOIN jobs USING (jid)
  WHERE exitcode IS NOT NULL AND time <= end_time AND time > end_time - INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT exitcode, event, minutes_before, count(*) AS n_jobs, avg(value) AS mean_value
FROM per_job
GROUP BY ALL
