WITH placements AS (SELECT *, unnest(hosts) AS host FROM jobs_that_ran)
SELECT a.jid AS jid_a, b.jid AS jid_b, count(*) AS n_shared_hosts,
  (epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time))) / 1e6
    AS overlap_seconds,
  coalesce(a.username = b.username, false) AS same_user
FROM placements a JOIN placements b USING (host)
WHERE a.jid < b.jid AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
