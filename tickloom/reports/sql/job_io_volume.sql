WITH steps AS (
  SELECT jid, event, (epoch_us(time) - lag(epoch_us(time)) OVER series) / 1e6 AS length,
    (value + lag(value) OVER series) / 2 * length AS volume
  FROM readings
  WHERE event IN ('block', 'nfs') AND value >= 0
  WINDOW series AS (PARTITION BY jid, host, event ORDER BY time)
)
SELECT jid,
  coalesce(sum(volume) FILTER (event = 'block'), 0) AS block_gb,
  coalesce(sum(length) FILTER (event = 'block'), 0) AS block_seconds,
  coalesce(sum(volume) FILTER (event = 'nfs'), 0) AS nfs_mb,
  coalesce(sum(length) FILTER (event = 'nfs'), 0) AS nfs_seconds
FROM steps
WHERE length <= 1800
GROUP BY jid
