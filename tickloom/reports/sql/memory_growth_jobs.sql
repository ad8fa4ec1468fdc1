WITH timed AS (
  SELECT *, (epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY jid, host)) / 3.6e9 AS elapsed
  FROM readings
  WHERE event = 'memused_minus_diskcache'
)
SELECT jid, host, count(*) AS n_readings, regr_slope(value, elapsed) AS gb_per_hour,
  regr_r2(value, elapsed) AS r_squared, max(value) AS peak_gb
FROM timed
GROUP BY jid, host
HAVING n_readings >= 6 AND min(value) < peak_gb AND gb_per_hour >= 0.1 AND r_squared >= 0.9
