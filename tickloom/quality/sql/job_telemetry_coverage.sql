SELECT jid, len(hosts) AS n_hosts,
  n_hosts * len(range(time_bucket(INTERVAL 10 MINUTE, start_time), end_time, INTERVAL 10 MINUTE))
    AS n_expected,
  coalesce(n, 0) AS n_observed, n_observed / n_expected AS coverage
FROM jobs_that_ran
LEFT JOIN (
  SELECT jid, count(DISTINCT (host, time_bucket(INTERVAL 10 MINUTE, time))) AS n
  FROM host_data JOIN jobs USING (jid)
  WHERE list_contains(hosts, host) AND start_time <= time AND time < end_time
  GROUP BY jid
) USING (jid)
WHERE len(hosts) > 0
