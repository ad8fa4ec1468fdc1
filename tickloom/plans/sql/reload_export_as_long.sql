SELECT DISTINCT s.time, s.jid, s.host, s.event, s.value, jobname, host_list[1] AS listed_host
FROM host_data s
JOIN export_events USING (event)
JOIN single_node_records j ON j.jid = s.jid AND submit_month = date_trunc('month', s.time)
SEMI JOIN wide ON time_block = s.time AND jid_block = s.jid AND host_block = s.host
WHERE required OR s.value IS NOT NULL
