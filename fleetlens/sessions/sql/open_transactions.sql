-- Open transactions. A filler after each two-unit character makes positions UTF-16 units.
WITH held AS (
    SELECT *, unnest(open_trans) AS t
    FROM (SELECT DISTINCT * FROM session_samples)
    WHERE request_status IS NOT NULL
), listed AS (
    SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory
)
SELECT held.server_id, captured_at, session_id, t.transaction_id, t.database_id, d.database_name,
       login_name, host_name,
       date_diff('second', t.begin_time, captured_at) AS open_seconds,
       t.log_record_count,
       CASE t.transaction_type
           WHEN 1 THEN 'Read/Write Transaction' WHEN 2 THEN 'Read-Only Transaction'
           WHEN 3 THEN 'System Transaction' WHEN 4 THEN 'Distributed Transaction'
           ELSE 'Unknown' END AS type_label,
       t.transaction_state,
       CASE t.transaction_state
           WHEN 0 THEN 'Initializing' WHEN 1 THEN 'Initialized, not started' WHEN 2 THEN 'Active'
           WHEN 3 THEN 'Ended' WHEN 4 THEN 'Distributed commit started'
           WHEN 5 THEN 'Prepared, awaiting resolution' WHEN 6 THEN 'Committed'
           WHEN 7 THEN 'Rolling back' WHEN 8 THEN 'Rolled back'
           ELSE 'Unknown' END AS state_label,
       replace(
           regexp_replace(sql_text, '[^\x00-\x{FFFF}]', '\0' || chr(1), 'g')
               [start_offset // 2 + 1 : if(end_offset = -1, -1, end_offset // 2 + 1)],
           chr(1), ''
       ) AS statement_text
FROM held
JOIN cached_plans USING (server_id, plan_handle)
LEFT JOIN listed d ON d.server_id = held.server_id AND d.database_id = t.database_id
