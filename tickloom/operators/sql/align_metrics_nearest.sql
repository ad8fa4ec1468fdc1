WITH matches AS (
  SELECT a.time, a.jid, a.host, m.event, m.value, required,
    abs(epoch_us(m.time) - epoch_us(a.time)) AS distance
  FROM readings a
  JOIN readings m ON m.jid = a.jid AND m.host = a.host
    AND m.time BETWEEN a.time - INTERVAL 60 SECOND AND a.time + INTERVAL 60 SECOND
  JOIN export_events e ON e.event = m.event
  WHERE a.event = 'block'
  QUALIFY 1 = row_number() OVER (
    PARTITION BY a.time, a.jid, a.host, m.event ORDER BY distance, m.time
  )
)
SELECT time, jid, host,
  max(value) FILTER (event = 'block' AND isfinite(value)) AS value_block,
  max(value) FILTER (event = 'cpuuser' AND isfinite(value)) AS value_cpuuser,
  max(value) FILTER (event = 'gpu_usage' AND isfinite(value)) AS value_gpu,
  max(value) FILTER (event = 'memused' AND isfinite(value)) AS value_memused,
  max(value) FILTER (event = 'memused_minus_diskcache' AND isfinite(value))
    AS value_memused_minus_diskcache,
  max(value) FILTER (event = 'nfs' AND isfinite(value)) AS nfs,
  max(distance) AS max_offset_us
FROM matches
GROUP BY time, jid, host
HAVING count(*) FILTER (required) = 5
