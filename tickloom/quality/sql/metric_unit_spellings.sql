SELECT event, unit, count(*) AS n_rows, count(DISTINCT host) AS n_hosts, min(time) AS first_time,
  max(time) AS last_time
FROM host_data
WHERE event IS NOT NULL
GROUP BY ALL
