WITH ticks AS (
  SELECT date_trunc('month', time_block) AS submit_month, jid_block AS jid, count(*) AS n
  FROM wide
  GROUP BY time_block, jid_block, host_block
),
records AS (SELECT jid, submit_month, count(*) AS n_job_rows FROM single_node_records GROUP BY ALL)
SELECT year(submit_month)::INT AS year, month(submit_month)::INT AS month, jid, n_job_rows,
  count(*) AS n_keys, sum(n)::DECIMAL(38, 0) AS n_wide_rows, max(n)::DECIMAL(38, 0) AS max_per_key
FROM ticks JOIN records USING (jid, submit_month)
GROUP BY ALL
