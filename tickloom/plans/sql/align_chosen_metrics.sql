SELECT time, jid, host, c.username, c.value AS value_cpuuser, g.value AS value_gpu,
  m.value AS value_memused, n.value AS nfs
FROM (FROM enriched WHERE event = 'cpuuser') c
JOIN (FROM enriched WHERE event = 'gpu_usage') g USING (time, jid, host)
LEFT JOIN (FROM enriched WHERE event = 'memused') m USING (time, jid, host)
LEFT JOIN (FROM enriched WHERE event = 'nfs') n USING (time, jid, host)
