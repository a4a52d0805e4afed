-- The last history row of each enabled job, if it is from yesterday or today.
SELECT DISTINCT server_id, job_id, job_name, run_status,
       MAP {0: 'Falha', 1: 'Sucesso', 2: 'Tentar Novamente', 3: 'Cancelado'}[run_status]
           AS status_label,
       try_strptime(printf('%08d %06d', run_date, run_time), '%Y%m%d %H%M%S') AS last_run,
       run_duration::BIGINT // 10000 * 3600 + run_duration % 10000 // 100 * 60 + run_duration % 100
           AS duration_seconds,
       message
FROM job_history
JOIN (SELECT server_id, unnest(jobs, max_depth := 2) FROM server_inventory)
    USING (server_id, job_id)
WHERE enabled
QUALIFY instance_id = max(instance_id) OVER (PARTITION BY server_id, job_id)
    AND run_date >= 20240309
