SELECT * EXCLUDE (host_text, hosts) REPLACE (host_text AS host_list)
FROM listed_jobs
WHERE strftime(submit_time, '%Y-%m') = '2022-09'
