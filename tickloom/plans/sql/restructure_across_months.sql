WITH dated AS (
  SELECT *, (
    SELECT max(date_trunc('month', submit_time))
    FROM job_data j
    WHERE j.jid = s.jid AND date_trunc('month', submit_time) <= s.time
  ) AS submit_month
  FROM (SELECT DISTINCT * FROM host_data WHERE host IS NOT NULL) s
),
paired AS (
  SELECT time, value, ngpus, submit_time, start_time, end_time, timelimit, nhosts, ncores, account,
    queue, host, jid, event, unit, jobname, exitcode, host_text AS host_list, username
  FROM dated JOIN single_node_records USING (jid, submit_month)
),
disk AS (
  SELECT (time, jid, host) AS tick, COLUMNS('.*') AS '\0_block' FROM paired WHERE event = 'block'
),
cpu AS (
  SELECT (time, jid, host) AS tick, COLUMNS('.*') AS '\0_cpuuser'
  FROM paired
  WHERE event = 'cpuuser'
),
ticked AS (SELECT (time, jid, host) AS tick, event, value FROM paired)
SELECT * EXCLUDE (tick)
FROM disk
JOIN cpu USING (tick)
LEFT JOIN (SELECT tick, value AS value_gpu FROM ticked WHERE event = 'gpu_usage') USING (tick)
JOIN (SELECT tick, value AS value_memused FROM ticked WHERE event = 'memused') USING (tick)
JOIN (
  SELECT tick, value AS value_memused_minus_diskcache
  FROM ticked
  WHERE event = 'memused_minus_diskcache'
) USING (tick)
JOIN (SELECT tick, value AS nfs FROM ticked WHERE event = 'nfs') USING (tick)
