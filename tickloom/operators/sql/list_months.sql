SELECT *, row_number() OVER (ORDER BY year, month)::INT AS ordinal
FROM (
  SELECT DISTINCT year(time)::INT AS year, month(time)::INT AS month
  FROM host_data
  WHERE time IS NOT NULL
)
