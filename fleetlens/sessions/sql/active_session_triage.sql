-- The user sessions that work, block others or hold a transaction, with their batch and plan.
WITH sessions AS (
    SELECT DISTINCT * FROM session_samples
), blockers AS (
    SELECT server_id, captured_at, blocking_session_id AS session_id, count(*) AS blocked
    FROM sessions s
    WHERE blocking_session_id > 0 AND blocking_session_id <> s.session_id
    GROUP BY ALL
), waits AS (
    SELECT server_id, captured_at, session_id, t.wait_type, t.wait_duration_ms
    FROM (SELECT server_id, captured_at, session_id, unnest(tasks) AS t FROM sessions)
    WHERE t.wait_type IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY server_id, captured_at, session_id
        ORDER BY t.wait_duration_ms DESC NULLS LAST, t.exec_context_id)
)
SELECT server_id, captured_at, session_id, login_name, host_name, s.database_id, request_status,
       cpu_time_ms, blocking_session_id, coalesce(blocked, 0) AS blocked_sessions,
       coalesce(list_unique([t.transaction_id FOR t IN open_trans]), 0)::INT AS open_transactions,
       coalesce(len(lock_requests), 0)::INT AS lock_count, wait_type, wait_duration_ms,
       sql_text AS batch_text, query_plan AS plan_xml
FROM sessions s
LEFT JOIN blockers USING (server_id, captured_at, session_id)
LEFT JOIN waits USING (server_id, captured_at, session_id)
LEFT JOIN cached_plans USING (server_id, plan_handle)
WHERE is_user_process AND (request_status IS NOT NULL OR len(open_trans) > 0 OR blocked > 0)
