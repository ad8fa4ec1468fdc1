SELECT * EXCLUDE (host_text, hosts, n_copies) REPLACE (host_text AS host_list),
  nullif(len(host_list), 0)::INT AS n_listed, n_copies
FROM (SELECT *, count(*) AS n_copies FROM listed_jobs GROUP BY ALL)
