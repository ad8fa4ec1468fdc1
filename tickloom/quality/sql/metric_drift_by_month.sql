WITH sides AS (
  SELECT event, date_trunc('month', time) AS period, value, 1 AS is_current FROM readings
  UNION ALL
  SELECT event, date_trunc('month', time) + INTERVAL 1 MONTH, value, 0 FROM readings
),
shares AS (
  SELECT event, period,
    sum(is_current) OVER both_months AS n_current,
    sum(1 - is_current) OVER both_months AS n_previous,
    sum(is_current) OVER up_to_value / n_current
      - sum(1 - is_current) OVER up_to_value / n_previous AS difference
  FROM sides
  WINDOW both_months AS (PARTITION BY event, period),
    up_to_value AS (PARTITION BY event, period ORDER BY value)
)
SELECT event, year(period)::INT AS year, month(period)::INT AS month,
  n_current::BIGINT AS n_current, n_previous::BIGINT AS n_previous,
  max(abs(difference)) AS ks_distance
FROM shares
WHERE n_current > 0 AND n_previous > 0
GROUP BY ALL
