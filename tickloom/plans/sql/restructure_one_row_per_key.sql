WITH kept AS (
  SELECT * FROM single_node_records
  QUALIFY 1 = row_number() OVER (
    PARTITION BY jid, submit_month
    ORDER BY end_time DESC NULLS LAST, submit_time, start_time, timelimit, nhosts, ncores, ngpus,
      account, username, queue, jobname, exitcode
  )
),
ticks AS (
  SELECT time, jid, host,
    max(value) FILTER (event = 'block' AND isfinite(value)) AS value_block,
    max(value) FILTER (event = 'cpuuser' AND isfinite(value)) AS value_cpuuser,
    max(value) FILTER (event = 'gpu_usage' AND isfinite(value)) AS value_gpu,
    max(value) FILTER (event = 'memused' AND isfinite(value)) AS value_memused,
    max(value) FILTER (event = 'memused_minus_diskcache' AND isfinite(value))
      AS value_memused_minus_diskcache,
    max(value) FILTER (event = 'nfs' AND isfinite(value)) AS nfs
  FROM host_data JOIN export_events USING (event)
  WHERE host IS NOT NULL
  GROUP BY ALL
  HAVING count(DISTINCT event) FILTER (required) = 5
)
SELECT ticks.*, kept.* EXCLUDE (jid, host_list, host_text, hosts, submit_month)
FROM ticks JOIN kept ON kept.jid = ticks.jid AND submit_month = date_trunc('month', time)
