WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY time, host, jid, event, unit, value) AS copy_number,
    count(DISTINCT event) FILTER (required) OVER (PARTITION BY time, jid, host) AS n_required,
    date_trunc('month', time) AS period
  FROM host_data LEFT JOIN export_events USING (event)
),
fates AS (
  SELECT period, CASE
    WHEN copy_number > 1 THEN 'repeat'
    WHEN time IS NULL THEN 'no_time'
    WHEN NOT EXISTS (FROM job_data j WHERE j.jid = s.jid) THEN 'no_job'
    WHEN NOT EXISTS (
      FROM job_data j WHERE j.jid = s.jid AND date_trunc('month', submit_time) = period
    ) THEN 'other_month'
    WHEN NOT EXISTS (
      FROM single_node_records j WHERE j.jid = s.jid AND submit_month = period
    ) THEN 'not_single_node'
    WHEN required IS NULL THEN 'other_metric'
    WHEN host IS NULL THEN 'no_host'
    WHEN n_required < 5 THEN 'incomplete'
    ELSE 'exported'
  END AS fate
  FROM numbered s
)
SELECT year(period)::INT AS year, month(period)::INT AS month, fate, count(*) AS n_rows
FROM fates
GROUP BY ALL
