SELECT s.time, s.host, s.event, s.unit, s.value, count(DISTINCT r.jid) AS n_candidates,
  CASE WHEN n_candidates = 1 THEN min(r.jid) END AS inferred_jid
FROM (FROM host_data WHERE jid IS NULL) s
LEFT JOIN (SELECT jid, start_time, end_time, unnest(hosts) AS host FROM runs) r
  ON r.host = s.host AND start_time <= s.time AND s.time < end_time
GROUP BY s.time, s.host, s.event, s.unit, s.value
