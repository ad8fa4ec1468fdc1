SELECT * EXCLUDE (tick) FROM up_to_gpu
