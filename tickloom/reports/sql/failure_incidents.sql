WITH RECURSIVE failures AS (
  FROM jobs WHERE end_time IS NOT NULL AND exitcode IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY')
),
placements AS (SELECT jid, epoch_us(end_time) AS ended, unnest(hosts) AS host FROM failures),
links AS (
  SELECT DISTINCT a.jid, b.jid AS other
  FROM placements a JOIN placements b USING (host)
  WHERE abs(a.ended - b.ended) <= 3600000000
),
reached(jid, origin) AS (
  SELECT jid, jid FROM failures
  UNION
  SELECT other, origin FROM reached JOIN links USING (jid) WHERE origin < other
),
members AS (SELECT jid, min(origin) AS incident FROM reached GROUP BY jid)
SELECT jid, incidents.*
FROM members
JOIN (
  SELECT incident, count(DISTINCT jid) AS n_jobs, count(DISTINCT host) AS n_hosts,
    min(end_time) AS first_end, max(end_time) AS last_end
  FROM members JOIN failures USING (jid) LEFT JOIN placements USING (jid)
  GROUP BY incident
) incidents USING (incident)
