WITH parts AS (
  SELECT *, unnest(range(date_trunc('month', start_time)::TIMESTAMP, end_time, INTERVAL 1 MONTH))
    AS period
  FROM runs
),
charged AS (
  SELECT *, (epoch_us(least(end_time, period + INTERVAL 1 MONTH))
    - epoch_us(greatest(start_time, period))) / 3.6e9 AS charged_hours
  FROM parts
)
SELECT year(period)::INT AS year, month(period)::INT AS month,
  CASE grouping(account, username) WHEN 0 THEN 'user' WHEN 1 THEN 'account' ELSE 'total' END
    AS scope,
  account, username, count(*) AS n_runs, sum(greatest(ncores, 0) * charged_hours) AS core_hours,
  sum(greatest(ngpus, 0) * charged_hours) AS gpu_hours
FROM charged
GROUP BY period, ROLLUP (account, username)
