SELECT *, (sum(est_rows) OVER (PARTITION BY year, month))::BIGINT AS month_rows
FROM (
  SELECT year(time)::INT AS year, month(time)::INT AS month, jid, count(*) AS est_rows
  FROM host_data
  WHERE time IS NOT NULL AND jid IS NOT NULL
  GROUP BY ALL
)
QUALIFY 100 * est_rows >= month_rows
