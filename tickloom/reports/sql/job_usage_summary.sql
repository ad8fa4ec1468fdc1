SELECT jid, username, queue, exitcode, count(DISTINCT host) AS n_hosts, count(value) AS n_readings,
  avg(value) FILTER (event = 'cpuuser') AS cpu_mean,
  (list(value ORDER BY value) FILTER (event = 'cpuuser'))
    [(95 * count(*) FILTER (event = 'cpuuser') + 99) // 100] AS cpu_p95,
  avg(value) FILTER (event = 'gpu_usage') AS gpu_mean,
  max(value) FILTER (event = 'memused') AS mem_peak,
  max(value) FILTER (event = 'memused_minus_diskcache') AS mem_nocache_peak,
  avg(value) FILTER (event = 'block') AS block_mean,
  avg(value) FILTER (event = 'nfs') AS nfs_mean
FROM jobs LEFT JOIN readings USING (jid)
GROUP BY jid, username, queue, exitcode
