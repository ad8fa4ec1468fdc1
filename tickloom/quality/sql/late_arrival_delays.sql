WITH delays AS (
  SELECT time,
    (epoch_us(min(arrived_at)) - epoch_us(date_trunc('month', time) + INTERVAL 1 MONTH)) / 3.6e9
      AS delay
  FROM host_data_late
  WHERE time IS NOT NULL
  GROUP BY time, host, jid, event, unit, value
)
SELECT year(time)::INT AS year, month(time)::INT AS month,
  list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS hours_p50,
  list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS hours_p95,
  max(delay) AS hours_max
FROM delays
GROUP BY ALL
