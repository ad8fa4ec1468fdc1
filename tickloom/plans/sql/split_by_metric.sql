SELECT event, count(*) AS n_rows, count(DISTINCT jid) AS n_jobs,
  count(*) - count(value) AS n_null_values, min(time) AS first_time, max(time) AS last_time
FROM enriched
WHERE event IS NOT NULL
GROUP BY ALL
