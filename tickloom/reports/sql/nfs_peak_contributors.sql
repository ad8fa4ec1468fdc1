WITH per_host AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, time) AS slot_start, jid, host, avg(value) AS rate
  FROM readings
  WHERE event = 'nfs' AND value >= 0
  GROUP BY ALL
),
slots AS (
  SELECT slot_start, sum(rate) AS total_rate, count(*) AS n_jobs,
    first(jid ORDER BY round(rate, 6) DESC, jid) AS top_jid,
    first(rate ORDER BY round(rate, 6) DESC, jid) AS top_rate
  FROM (SELECT slot_start, jid, sum(rate) AS rate FROM per_host GROUP BY ALL)
  GROUP BY slot_start
)
SELECT year(slot_start)::INT AS year, month(slot_start)::INT AS month,
  row_number() OVER (PARTITION BY year, month ORDER BY round(total_rate, 6) DESC, slot_start)::INT
    AS place,
  *
FROM slots
QUALIFY place <= 10
