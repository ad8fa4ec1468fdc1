SELECT month(time)::INT AS month, count(*) AS n_samples FROM host_data GROUP BY ALL
