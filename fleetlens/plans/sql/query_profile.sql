-- Costs of matching batches. A filler after each two-unit character makes positions UTF-16 units.
SELECT server_id, objtype, query_hash, query_plan_hash,
       sum(execution_count)::BIGINT AS executions,
       sum(COLUMNS('^total_(.*)'))::BIGINT AS "total_\1",
       (sum(COLUMNS('^total_(.*)')) // sum(execution_count))::BIGINT AS "avg_\1",
       sum(size_in_bytes) / 1048576 AS cache_mb,
       min(replace(
           regexp_replace(sql_text, '[^\x00-\x{FFFF}]', '\0' || chr(1), 'g')
               [start_offset // 2 + 1 : if(end_offset = -1, -1, end_offset // 2 + 1)],
           chr(1), ''
       )) AS example_statement,
       min(plan_handle) AS example_plan_handle
FROM (
    SELECT * EXCLUDE (total_clr_time)
    FROM (SELECT *, unnest(query_stats, max_depth := 2) FROM cached_plans)
)
WHERE sql_text ILIKE '%member%lastname%' AND NOT contains(lower(sql_text), 'dm_exec')
GROUP BY server_id, objtype, query_hash, query_plan_hash
