-- The waiting tasks of user requests.
SELECT server_id, captured_at, session_id, t.exec_context_id, t.scheduler_id, t.wait_type,
       last_wait_type, t.wait_duration_ms,
       CASE WHEN t.wait_type <> 'SLEEP_TASK' THEN row_number() OVER (
           PARTITION BY server_id, captured_at, t.wait_type = 'SLEEP_TASK'
           ORDER BY t.wait_duration_ms DESC NULLS LAST, session_id, t.exec_context_id
       ) END AS wait_rank,
       blocking_session_id, t.resource_description,
       CASE WHEN t.wait_type = 'CXPACKET' AND contains(t.resource_description, '=')
            THEN string_split(t.resource_description, '=')[-1] END AS node_id,
       dop, s.database_id, sql_text, query_plan IS NOT NULL AS has_plan
FROM (SELECT *, unnest(tasks) AS t FROM (SELECT DISTINCT * FROM session_samples)) s
LEFT JOIN cached_plans USING (server_id, plan_handle)
WHERE is_user_process AND request_status IS NOT NULL AND t.wait_type IS NOT NULL
