SELECT jid, submit_time, exitcode, concat_ws(',',
  CASE WHEN jid IS NULL THEN 'no_jid' END,
  CASE WHEN submit_time IS NULL THEN 'no_submit_time' END,
  CASE WHEN start_time < submit_time OR end_time < start_time THEN 'time_order' END,
  CASE WHEN least(timelimit, nhosts, ncores) < 1 OR ngpus < 0 THEN 'bad_request' END,
  CASE WHEN start_time IS NOT NULL AND coalesce(len(host_list), 0) = 0 THEN 'no_hosts' END,
  CASE WHEN len(host_list) > 0 AND len(host_list) <> nhosts THEN 'host_count' END,
  CASE WHEN len(hosts) < len(host_list) OR list_contains(hosts, '') THEN 'bad_host' END
) AS problems
FROM job_records
WHERE problems <> ''
