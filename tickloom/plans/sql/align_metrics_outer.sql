SELECT time, jid, host,
  max(value) FILTER (event = 'block' AND isfinite(value)) AS value_block,
  max(value) FILTER (event = 'cpuuser' AND isfinite(value)) AS value_cpuuser,
  max(value) FILTER (event = 'gpu_usage' AND isfinite(value)) AS value_gpu,
  max(value) FILTER (event = 'memused' AND isfinite(value)) AS value_memused,
  max(value) FILTER (event = 'memused_minus_diskcache' AND isfinite(value))
    AS value_memused_minus_diskcache,
  max(value) FILTER (event = 'nfs' AND isfinite(value)) AS nfs,
  count(DISTINCT event)::INT AS n_present,
  count(DISTINCT event) FILTER (required) = 5 AS complete
FROM host_data JOIN export_events USING (event)
WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL
GROUP BY ALL
