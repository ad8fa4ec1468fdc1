SELECT year(time_block)::INT AS year, month(time_block)::INT AS month, count(*) AS n_rows,
  count(DISTINCT jid_block) AS n_jobs
FROM wide
GROUP BY ALL
