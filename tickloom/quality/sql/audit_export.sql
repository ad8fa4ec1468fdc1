SELECT year(time)::INT AS year, month(time)::INT AS month, jid,
  coalesce(sum(n_rows) FILTER (with_late), 0)::DECIMAL(38, 0) AS rows_due,
  coalesce(sum(n_rows) FILTER (NOT with_late), 0)::BIGINT AS rows_published
FROM late_yields
GROUP BY ALL
HAVING rows_due <> rows_published
