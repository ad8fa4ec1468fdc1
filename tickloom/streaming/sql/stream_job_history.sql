SELECT change_id, jid, account, exitcode, start_time, end_time, changed_at AS valid_from,
  lead(changed_at) OVER (PARTITION BY jid ORDER BY changed_at, change_id) AS valid_to,
  valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM job_data_changes)
QUALIFY op <> 'delete'
