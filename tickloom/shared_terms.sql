WITH
-- The greatest finite value of each job, host, event and time.
readings AS (
  SELECT jid, host, event, time, max(value) AS value
  FROM host_data
  WHERE jid IS NOT NULL AND host IS NOT NULL AND event IS NOT NULL AND time IS NOT NULL
    AND isfinite(value)
  GROUP BY ALL
),
export_events(event, required) AS (
  VALUES ('block', true), ('cpuuser', true), ('gpu_usage', false), ('memused', true),
    ('memused_minus_diskcache', true), ('nfs', true)
),
-- Job records with their host list also as plain text and as a set of names.
listed_jobs AS (
  SELECT *,
    CASE WHEN len(host_list) = 0 THEN '{}' ELSE
      '{' || array_to_string([coalesce(name, 'NULL') FOR name IN host_list], ',') || '}'
    END AS host_text,
    list_distinct(host_list) AS hosts
  FROM job_data
),
job_records AS (SELECT DISTINCT * FROM listed_jobs),
runs AS (SELECT * FROM job_records WHERE submit_time <= start_time AND start_time < end_time),
-- Job ids with exactly one distinct record.
jobs AS (
  SELECT * FROM job_records WHERE jid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY jid) = 1
),
jobs_that_ran AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS run_seconds
  FROM jobs
  WHERE submit_time <= start_time AND start_time < end_time
),
single_node_records AS (
  SELECT *, date_trunc('month', submit_time) AS submit_month
  FROM job_records
  WHERE len(host_list) = 1
),
enriched AS (
  SELECT s.time, s.host, s.jid, s.event, s.unit, s.value, exitcode, timelimit, ngpus, account,
    username, start_time, nhosts, end_time, host_text AS host_list, queue, submit_time, ncores,
    jobname
  FROM (SELECT DISTINCT * FROM host_data) s
  JOIN single_node_records j ON j.jid = s.jid AND submit_month = date_trunc('month', s.time)
),
carried AS (
  SELECT time, value, ngpus, submit_time, start_time, end_time, timelimit, nhosts, ncores, account,
    queue, host, jid, event, unit, jobname, exitcode, host_list, username
  FROM enriched
),
block_rows AS (
  SELECT (time, jid, host) AS tick, COLUMNS('.*') AS '\0_block' FROM carried WHERE event = 'block'
),
cpu_rows AS (
  SELECT (time, jid, host) AS tick, COLUMNS('.*') AS '\0_cpuuser'
  FROM carried
  WHERE event = 'cpuuser'
),
tick_values AS (SELECT (time, jid, host) AS tick, event, value FROM enriched),
-- The wide table, one metric at a time.
up_to_cpu AS (FROM block_rows JOIN cpu_rows USING (tick) WHERE host_block IS NOT NULL),
up_to_gpu AS (
  FROM up_to_cpu
  LEFT JOIN (SELECT tick, value AS value_gpu FROM tick_values WHERE event = 'gpu_usage')
    USING (tick)
),
up_to_memory AS (
  SELECT up_to_gpu.*, value AS value_memused
  FROM up_to_gpu JOIN tick_values USING (tick)
  WHERE event = 'memused'
),
up_to_uncached_memory AS (
  SELECT up_to_memory.*, value AS value_memused_minus_diskcache
  FROM up_to_memory JOIN tick_values USING (tick)
  WHERE event = 'memused_minus_diskcache'
),
wide AS (
  SELECT up_to_uncached_memory.* EXCLUDE (tick), value AS nfs
  FROM up_to_uncached_memory JOIN tick_values USING (tick)
  WHERE event = 'nfs'
),
-- Each tick's wide rows, without and with the late samples.
late_yields AS (
  SELECT with_late, s.time, s.jid, s.host, count(*) FILTER (event = 'gpu_usage') AS n_gpu,
    count(*) FILTER (event = 'block') * count(*) FILTER (event = 'cpuuser')
      * count(*) FILTER (event = 'memused') * count(*) FILTER (event = 'memused_minus_diskcache')
      * count(*) FILTER (event = 'nfs') * greatest(n_gpu, 1) AS n_rows
  FROM (
    SELECT false AS with_late, * FROM host_data
    UNION SELECT true, * FROM host_data
    UNION SELECT true, * EXCLUDE (arrived_at) FROM host_data_late
  ) s
  JOIN single_node_records j ON j.jid = s.jid AND submit_month = date_trunc('month', s.time)
  WHERE s.host IS NOT NULL
  GROUP BY with_late, s.time, s.jid, s.host
)
