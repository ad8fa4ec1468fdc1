WITH marked AS (
  SELECT *, value >= 5
    OR time > lag(time) OVER (PARTITION BY jid, host ORDER BY time) + INTERVAL 1500 SECOND AS breaks
  FROM readings
  WHERE event = 'cpuuser'
),
numbered AS (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY jid, host ORDER BY time) AS number
  FROM marked
)
SELECT jid, host, min(time) AS idle_from, max(time) AS idle_to, count(*) AS n_readings
FROM numbered
WHERE value < 5
GROUP BY jid, host, number
HAVING idle_to >= idle_from + INTERVAL 1800 SECOND
