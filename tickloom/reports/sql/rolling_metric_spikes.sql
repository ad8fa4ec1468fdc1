SELECT jid, host, event, time, value, count(*) OVER baseline AS n_baseline,
  avg(value) OVER baseline AS baseline_mean, stddev_samp(value) OVER baseline AS baseline_sd
FROM readings
WINDOW baseline AS (
  PARTITION BY jid, host, event ORDER BY epoch_us(time)
  RANGE BETWEEN 7200000000 PRECEDING AND 1 PRECEDING
)
QUALIFY n_baseline >= 6 AND min(value) OVER baseline < max(value) OVER baseline
  AND abs(value - baseline_mean) > 6 * baseline_sd
