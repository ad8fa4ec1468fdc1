SELECT *, count(*) AS n_copies FROM host_data GROUP BY ALL
