WITH used AS (FROM readings SEMI JOIN export_events USING (event))
SELECT queue, a.event AS metric_a, b.event AS metric_b, count(*) AS n_pairs,
  CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
    THEN corr(a.value, b.value) END AS correlation
FROM used a JOIN used b USING (time, jid, host) JOIN jobs USING (jid)
WHERE a.event < b.event AND len(host_list) = 1
GROUP BY ALL
