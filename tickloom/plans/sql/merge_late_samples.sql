SELECT DISTINCT *, NULL::TIMESTAMP AS first_arrived_at FROM host_data
UNION ALL
SELECT * EXCLUDE (arrived_at), min(arrived_at)
FROM host_data_late l
WHERE NOT EXISTS (
  FROM host_data s
  WHERE (s.time, s.host, s.jid, s.event, s.unit, s.value)
    IS NOT DISTINCT FROM (l.time, l.host, l.jid, l.event, l.unit, l.value)
)
GROUP BY ALL
