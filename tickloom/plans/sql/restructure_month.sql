SELECT * FROM wide WHERE strftime(time_block, '%Y-%m') = '2022-09'
