SELECT year(time)::INT AS year, month(time)::INT AS month, event,
  CASE WHEN required THEN 'required' WHEN NOT required THEN 'optional' ELSE 'unused' END AS role,
  count(*) AS n_rows
FROM enriched LEFT JOIN export_events USING (event)
GROUP BY ALL
