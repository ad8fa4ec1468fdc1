SELECT * FROM host_data WHERE strftime(time, '%Y-%m') = '2022-09'
