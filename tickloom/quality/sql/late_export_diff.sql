SELECT time, jid, host,
  CASE
    WHEN coalesce(earlier.n_rows, 0) = 0 THEN 'added'
    WHEN later.n_rows > earlier.n_rows THEN 'multiplied'
    WHEN later.n_gpu > 0 AND earlier.n_gpu = 0 THEN 'gpu_filled'
  END AS change_kind,
  coalesce(earlier.n_rows, 0) AS rows_before, later.n_rows AS rows_after
FROM (FROM late_yields WHERE with_late) later
LEFT JOIN (FROM late_yields WHERE NOT with_late) earlier USING (time, jid, host)
WHERE rows_after > 0 AND change_kind IS NOT NULL
