WITH measured AS (
  SELECT *, (epoch_us(start_time) - epoch_us(submit_time)) / 1e6 AS waited,
    CASE WHEN timelimit > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 / timelimit END
      AS used
  FROM runs
)
SELECT queue, year(submit_time)::INT AS year, month(submit_time)::INT AS month, count(*) AS n_runs,
  count(*) FILTER (exitcode = 'TIMEOUT') AS n_timeouts,
  list(waited ORDER BY waited)[(50 * count(*) + 99) // 100] AS wait_p50,
  list(waited ORDER BY waited)[(95 * count(*) + 99) // 100] AS wait_p95,
  max(waited) AS wait_max,
  list(used ORDER BY used NULLS LAST)[(50 * count(used) + 99) // 100] AS limit_used_p50
FROM measured
GROUP BY ALL
