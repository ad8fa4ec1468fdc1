SELECT jid, host, lag(time) OVER (PARTITION BY jid, host ORDER BY time) AS gap_start,
  time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT jid, host, time FROM host_data)
WHERE jid IS NOT NULL AND host IS NOT NULL AND time IS NOT NULL
QUALIFY gap_seconds > 900
