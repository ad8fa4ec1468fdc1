SELECT * EXCLUDE (tick) FROM up_to_uncached_memory
