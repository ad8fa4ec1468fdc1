WITH parts AS (
  SELECT hour_start, greatest(ncores, 0) AS cores, greatest(start_time, hour_start) AS since,
    least(end_time, hour_start + INTERVAL 1 HOUR) AS until
  FROM (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM runs
  )
),
levels AS (
  SELECT hour_start, count(*) AS n, sum(cores) AS cores
  FROM (SELECT DISTINCT hour_start, since AS instant FROM parts) JOIN parts USING (hour_start)
  WHERE since <= instant AND instant < until
  GROUP BY hour_start, instant
)
SELECT *
FROM (
  SELECT hour_start, count(*) AS n_runs,
    sum(cores * ((epoch_us(until) - epoch_us(since)) / 3.6e9)) AS mean_cores
  FROM parts
  GROUP BY ALL
)
JOIN (
  SELECT hour_start, max(n) AS peak_runs, max(cores)::BIGINT AS peak_cores FROM levels GROUP BY ALL
) USING (hour_start)
