-- Requests by CPU time. A filler after each two-unit character makes positions UTF-16 units.
SELECT server_id, captured_at, session_id,
       row_number() OVER (
           PARTITION BY server_id, captured_at ORDER BY cpu_time_ms DESC NULLS LAST, session_id
       ) AS cpu_rank,
       cpu_time_ms, request_status, plan_handle,
       replace(
           regexp_replace(sql_text, '[^\x00-\x{FFFF}]', '\0' || chr(1), 'g')
               [start_offset // 2 + 1 : if(end_offset = -1, -1, end_offset // 2 + 1)],
           chr(1), ''
       ) AS statement_text
FROM (SELECT DISTINCT * FROM session_samples)
JOIN cached_plans USING (server_id, plan_handle)
WHERE request_status IS NOT NULL
