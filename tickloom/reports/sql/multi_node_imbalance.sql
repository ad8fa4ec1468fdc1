SELECT jid, count(*) AS n_hosts, min(cpu) AS min_load, avg(cpu) AS mean_load, max(cpu) AS max_load,
  CASE WHEN max_load > 0 THEN mean_load / max_load END AS balance,
  first(host ORDER BY round(cpu, 9), host) AS idlest_host
FROM (SELECT jid, host, avg(value) AS cpu FROM readings WHERE event = 'cpuuser' GROUP BY ALL)
GROUP BY jid
HAVING n_hosts >= 2
