WITH steps AS (
  SELECT jid, host, event, epoch_us(time) AS t0, value AS v0,
    lead(epoch_us(time)) OVER series AS t1, lead(value) OVER series AS v1
  FROM readings
  WINDOW series AS (PARTITION BY jid, host, event ORDER BY time)
),
inside AS (
  SELECT *, 600000000 * unnest(range(t0 // 600000000 - 1, t1 // 600000000 + 2)) AS t
  FROM steps
  WHERE t1 - t0 <= 3600000000
)
SELECT jid, host, event, time AS grid_time, value, false AS interpolated
FROM readings
WHERE epoch_us(time) % 600000000 = 0
UNION ALL
SELECT jid, host, event, make_timestamp(t), v0 + (v1 - v0) * ((t - t0) / (t1 - t0)), true
FROM inside
WHERE t0 < t AND t < t1
