WITH per_host AS (
  SELECT jid, time_bucket(INTERVAL 10 MINUTE, time) AS slot_start, host, event, avg(value) AS value
  FROM readings JOIN export_events USING (event) JOIN jobs USING (jid)
  WHERE len(host_list) >= 2
  GROUP BY ALL
)
SELECT jid, slot_start, count(DISTINCT host) AS n_hosts,
  sum(value) FILTER (event = 'block') AS value_block,
  avg(value) FILTER (event = 'cpuuser') AS value_cpuuser,
  avg(value) FILTER (event = 'gpu_usage') AS value_gpu,
  sum(value) FILTER (event = 'memused') AS value_memused,
  sum(value) FILTER (event = 'memused_minus_diskcache') AS value_memused_minus_diskcache,
  sum(value) FILTER (event = 'nfs') AS nfs
FROM per_host
GROUP BY ALL
