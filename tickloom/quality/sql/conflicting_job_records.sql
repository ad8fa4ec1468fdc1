SELECT jid, count(*) AS n_variants,
  concat_ws(',',
    CASE WHEN count(DISTINCT [submit_time]) > 1 THEN 'submit_time' END,
    CASE WHEN count(DISTINCT [start_time]) > 1 THEN 'start_time' END,
    CASE WHEN count(DISTINCT [end_time]) > 1 THEN 'end_time' END,
    CASE WHEN count(DISTINCT [timelimit]) > 1 THEN 'timelimit' END,
    CASE WHEN count(DISTINCT [nhosts]) > 1 THEN 'nhosts' END,
    CASE WHEN count(DISTINCT [ncores]) > 1 THEN 'ncores' END,
    CASE WHEN count(DISTINCT [ngpus]) > 1 THEN 'ngpus' END,
    CASE WHEN count(DISTINCT [account]) > 1 THEN 'account' END,
    CASE WHEN count(DISTINCT [username]) > 1 THEN 'username' END,
    CASE WHEN count(DISTINCT [queue]) > 1 THEN 'queue' END,
    CASE WHEN count(DISTINCT [jobname]) > 1 THEN 'jobname' END,
    CASE WHEN count(DISTINCT [exitcode]) > 1 THEN 'exitcode' END,
    CASE WHEN count(DISTINCT [host_list]) > 1 THEN 'host_list' END
  ) AS differing,
  count(DISTINCT date_trunc('month', submit_time)) AS n_submit_months,
  count(submit_time) FILTER (len(host_list) = 1)
    > count(DISTINCT date_trunc('month', submit_time)) FILTER (len(host_list) = 1) AS multiplies
FROM job_records
WHERE jid IS NOT NULL
GROUP BY jid
HAVING n_variants > 1
