WITH windowed AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE, time) - to_minutes(unnest([0, 30])) AS window_start
  FROM (SELECT DISTINCT * FROM host_data)
  WHERE time IS NOT NULL AND host IS NOT NULL AND isfinite(value)
    AND event IN ('cpuuser', 'memused')
)
SELECT host, window_start, count(*) FILTER (event = 'cpuuser') AS n_cpu,
  avg(value) FILTER (event = 'cpuuser') AS cpu_mean,
  max(value) FILTER (event = 'memused') AS mem_peak
FROM windowed
GROUP BY ALL
