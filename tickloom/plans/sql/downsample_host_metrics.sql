WITH tiered AS (
  SELECT *, unnest(['hour', 'day', 'month']) AS tier
  FROM (SELECT DISTINCT * FROM host_data)
  WHERE time IS NOT NULL AND host IS NOT NULL AND event IS NOT NULL AND isfinite(value)
)
SELECT tier, date_trunc(tier, time)::TIMESTAMP AS period_start, host, event, count(*) AS n_samples,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM tiered
GROUP BY ALL
