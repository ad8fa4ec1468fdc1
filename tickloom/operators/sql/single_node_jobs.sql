SELECT * EXCLUDE (host_list, host_text, hosts, submit_month), host_list[1] AS listed_host,
  year(submit_time)::INT AS year, month(submit_time)::INT AS month
FROM single_node_records
