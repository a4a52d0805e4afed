-- Checked and violating rows per constraint and server.
WITH outcomes (constraint_name, server_id, breaks) AS (
    SELECT 'fk_job', server_id, NOT coalesce(job_id IN [j.job_id FOR j IN jobs], false)
    FROM job_history LEFT JOIN server_inventory USING (server_id)
    UNION ALL
    SELECT 'fk_plan', server_id, plan_handle IS NOT NULL AND objtype IS NULL
    FROM session_samples LEFT JOIN cached_plans USING (server_id, plan_handle)
    UNION ALL
    SELECT 'fk_database', server_id,
           NOT list_contains(coalesce([d.database_id FOR d IN dbs], []), database_id)
    FROM cached_plans LEFT JOIN server_inventory USING (server_id)
    UNION ALL
    SELECT 'ck_backup_size', server_id, backup_size <= 0 FROM backup_sets
    UNION ALL
    SELECT 'ck_backup_order', server_id, backup_finish_date < backup_start_date FROM backup_sets
)
SELECT constraint_name, server_id, count(*) AS checked_rows,
       count(*) FILTER (breaks) AS violating_rows, violating_rows = 0 AS is_trusted
FROM outcomes
GROUP BY constraint_name, server_id
