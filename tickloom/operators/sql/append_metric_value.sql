SELECT time, jid, host, used.value AS value_memused, uncached.value AS value_memused_minus_diskcache
FROM enriched used JOIN enriched uncached USING (time, jid, host)
WHERE used.event = 'memused' AND uncached.event = 'memused_minus_diskcache'
