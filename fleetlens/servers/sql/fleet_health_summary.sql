-- Five signs of trouble per server.
SELECT server_id, server_name,
       (
           SELECT first(wait_type ORDER BY wait_time_ms DESC, wait_type)
           FROM (FROM wait_samples QUALIFY rank() OVER (PARTITION BY server_id
                                                        ORDER BY captured_at DESC) = 1)
           WHERE server_id = s.server_id AND waiting_tasks_count > 0
             AND NOT coalesce(list_contains(s.ignorable_waits, wait_type), false)
       ) AS top_wait_type,
       (
           SELECT count(DISTINCT session_id)
           FROM (FROM session_samples QUALIFY rank() OVER (PARTITION BY server_id
                                                           ORDER BY captured_at DESC) = 1)
           WHERE server_id = s.server_id
             AND blocking_session_id > 0 AND blocking_session_id <> session_id
       ) AS blocked_sessions,
       (
           SELECT count(DISTINCT instance_id)
           FROM job_history
           WHERE server_id = s.server_id AND step_id = 0 AND run_status = 0 AND run_date >= 20240309
       ) AS failed_runs,
       (
           SELECT count(*)
           FROM (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
           ANTI JOIN (SELECT *, unnest(media, max_depth := 2) FROM backup_sets) b
             ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
            AND backup_type = 'D' AND device_type <> 7
           WHERE d.server_id = s.server_id AND d.database_name <> 'tempdb'
       ) AS unprotected_databases,
       (
           SELECT max(io_stall_read_ms // num_of_reads)
           FROM (FROM file_polls QUALIFY rank() OVER (PARTITION BY server_id
                                                      ORDER BY captured_at DESC) = 1)
           WHERE server_id = s.server_id AND num_of_reads > 0
       ) AS worst_read_latency_ms
FROM server_inventory s
