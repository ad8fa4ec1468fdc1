SELECT * FROM host_data UNION SELECT * EXCLUDE (arrived_at) FROM host_data_late
