SELECT * FROM host_data
