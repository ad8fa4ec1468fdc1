SELECT * EXCLUDE (tick) FROM block_rows
