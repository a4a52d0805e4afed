-- Statements of procedures. A filler after each two-unit character makes positions UTF-16 units.
SELECT server_id, plan_handle, start_offset, end_offset, database_id,
       object_name AS procedure_name, usecounts AS procedure_executions, plan_version,
       execution_count,
       replace(
           regexp_replace(sql_text, '[^\x00-\x{FFFF}]', '\0' || chr(1), 'g')
               [start_offset // 2 + 1 : if(end_offset = -1, -1, end_offset // 2 + 1)],
           chr(1), ''
       ) AS statement_text,
       query_hash, query_plan_hash
FROM (SELECT *, unnest(query_stats, max_depth := 2) FROM cached_plans)
WHERE objtype = 'Proc' AND object_name IS NOT NULL
