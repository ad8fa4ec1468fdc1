WITH islands AS (
  SELECT *, row_number() OVER (PARTITION BY jid, host, event ORDER BY time)
    - row_number() OVER (PARTITION BY jid, host, event, value ORDER BY time) AS island
  FROM readings
)
SELECT jid, host, event, min(time) AS first_time, max(time) AS last_time, count(*) AS n_readings,
  value
FROM islands
WHERE value NOT IN (0, 100)
GROUP BY jid, host, event, value, island
HAVING n_readings >= 6
