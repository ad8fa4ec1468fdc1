WITH rates AS (
  SELECT host, count(*) AS n_runs,
    count(*) FILTER (exitcode IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY')) AS n_failed,
    n_failed / n_runs AS failure_rate
  FROM (SELECT exitcode, unnest(hosts) AS host FROM runs WHERE exitcode IS NOT NULL)
  GROUP BY host
)
SELECT *,
  CASE WHEN n_failed = 0 THEN 0 ELSE
    (failure_rate + 1.96 ^ 2 / (2 * n_runs)
      - 1.96 * sqrt(failure_rate * (1 - failure_rate) / n_runs + 1.96 ^ 2 / (4 * n_runs ^ 2)))
    / (1 + 1.96 ^ 2 / n_runs)
  END AS rate_low,
  rate_low > sum(n_failed) OVER () / sum(n_runs) OVER () AS suspect
FROM rates
