SELECT time, jid, host, event, count(*) AS n_variants, count(DISTINCT [value]) AS n_values,
  count(DISTINCT [unit]) AS n_units, min(value) FILTER (isfinite(value)) AS min_value,
  max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT DISTINCT * FROM host_data)
WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL AND event IS NOT NULL
GROUP BY ALL
HAVING n_variants > 1
