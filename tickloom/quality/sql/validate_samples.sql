WITH facts AS (
  SELECT *,
    EXISTS (FROM job_data j WHERE j.jid = s.jid) AS known,
    EXISTS (FROM job_data j WHERE j.jid = s.jid AND list_contains(host_list, s.host)) AS listed,
    EXISTS (
      FROM job_data j
      WHERE j.jid = s.jid AND start_time <= s.time AND (end_time IS NULL OR s.time <= end_time)
    ) AS running
  FROM (SELECT DISTINCT * FROM host_data) s
)
SELECT * EXCLUDE (known, listed, running), concat_ws(',',
  CASE WHEN time IS NULL OR host IS NULL OR jid IS NULL OR event IS NULL THEN 'null_key' END,
  CASE WHEN event NOT IN (SELECT event FROM export_events) THEN 'unknown_metric' END,
  CASE WHEN value IS NULL OR NOT isfinite(value) OR value < 0
    OR value > 100 AND event IN ('cpuuser', 'gpu_usage') THEN 'bad_value' END,
  CASE WHEN jid IS NOT NULL AND NOT known THEN 'orphan' END,
  CASE WHEN known AND host IS NOT NULL AND NOT listed THEN 'off_host' END,
  CASE WHEN known AND time IS NOT NULL AND NOT running THEN 'outside_run' END
) AS problems
FROM facts
WHERE problems <> ''
