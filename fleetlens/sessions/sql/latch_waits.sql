-- The tasks of user requests that wait for something other than sleep.
SELECT server_id, captured_at, session_id, t.exec_context_id, t.wait_type, t.wait_duration_ms,
       t.resource_description, last_wait_type, blocking_session_id,
       row_number() OVER (
           PARTITION BY server_id, captured_at
           ORDER BY t.wait_duration_ms DESC NULLS LAST, session_id, t.exec_context_id
       ) AS wait_rank
FROM (SELECT *, unnest(tasks) AS t FROM (SELECT DISTINCT * FROM session_samples))
WHERE is_user_process AND request_status IS NOT NULL AND t.wait_type <> 'SLEEP_TASK'
