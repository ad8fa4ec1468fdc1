WITH RECURSIVE named AS (FROM jobs_that_ran WHERE username IS NOT NULL AND jobname IS NOT NULL),
parents AS (
  SELECT child.jid, p.jid AS parent_jid, p.run_seconds
  FROM named child
  LEFT JOIN (FROM named WHERE exitcode IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY', 'TIMEOUT')) p
    ON p.username = child.username AND p.jobname = child.jobname
    AND p.end_time BETWEEN child.submit_time - INTERVAL 2 HOUR AND child.submit_time
  QUALIFY row_number() OVER (PARTITION BY child.jid ORDER BY p.end_time DESC, p.jid) = 1
),
chains AS (
  SELECT jid, parent_jid, jid AS root_jid, 1 AS attempt, 0::DOUBLE AS lost_seconds
  FROM parents
  WHERE parent_jid IS NULL
  UNION ALL
  SELECT parents.jid, parents.parent_jid, root_jid, attempt + 1, lost_seconds + run_seconds
  FROM parents JOIN chains ON chains.jid = parents.parent_jid
)
SELECT * FROM chains
