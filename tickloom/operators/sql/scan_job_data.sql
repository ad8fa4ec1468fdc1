SELECT * EXCLUDE (host_text, hosts) REPLACE (host_text AS host_list) FROM listed_jobs
