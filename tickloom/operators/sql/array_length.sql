SELECT jid, nhosts, nullif(len(host_list), 0)::INT AS n_listed FROM job_data
