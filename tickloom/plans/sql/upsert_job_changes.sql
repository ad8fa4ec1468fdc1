WITH latest AS (
  SELECT * FROM job_data_changes
  QUALIFY row_number() OVER (PARTITION BY jid ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
  SELECT DISTINCT job_data.*, NULL::BIGINT AS change_id FROM job_data ANTI JOIN latest USING (jid)
  UNION ALL BY NAME
  SELECT * EXCLUDE (changed_at, op) FROM latest WHERE op <> 'delete'
)
SELECT * REPLACE (
  CASE WHEN len(host_list) = 0 THEN '{}' ELSE
    '{' || array_to_string([coalesce(name, 'NULL') FOR name IN host_list], ',') || '}'
  END AS host_list
)
FROM merged
