WITH ticks AS (
  SELECT time, host, list(event) AS present
  FROM host_data JOIN export_events USING (event)
  WHERE required AND time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL
  GROUP BY time, jid, host
),
lacks AS (
  SELECT *, [
    name FOR name IN ['block', 'cpuuser', 'memused', 'memused_minus_diskcache', 'nfs']
    IF NOT list_contains(present, name)
  ] AS lacking
  FROM ticks
),
patterns AS (
  SELECT year(time)::INT AS year, month(time)::INT AS month,
    CASE WHEN len(lacking) = 0 THEN 'none' ELSE array_to_string(lacking, ',') END AS missing,
    count(*) AS n_ticks, count(DISTINCT host) AS n_hosts
  FROM lacks
  GROUP BY ALL
)
SELECT *, n_ticks / sum(n_ticks) OVER (PARTITION BY year, month) AS share FROM patterns
