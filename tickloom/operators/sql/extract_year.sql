SELECT year(time)::INT AS year, count(*) AS n_samples FROM host_data GROUP BY ALL
