-- Nine installation checks for every server.
WITH options AS (
    SELECT server_id, setting_name, setting_value::DOUBLE AS value
    FROM (SELECT server_id, unnest(settings, max_depth := 2) FROM server_inventory)
    WHERE regexp_full_match(setting_value, '[0-9]+')
), files AS (
    SELECT DISTINCT *, lower(physical_name[1]) AS drive FROM file_polls
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id)
), layouts AS (
    SELECT server_id,
           list_has_any(list(drive) FILTER (database_id <> 2 AND file_type = 'ROWS'),
                        list(drive) FILTER (database_id <> 2 AND file_type = 'LOG'))
               IS NOT true AS data_log_apart,
           list_has_any(list(drive) FILTER (database_id = 2), list(drive) FILTER (database_id <> 2))
               IS NOT true AS tempdb_apart,
           coalesce(list(size_pages) FILTER (database_id = 2 AND file_type = 'ROWS'), []) AS sizes
    FROM files GROUP BY ALL
), chosen AS (
    SELECT server_id, map(list(setting_name), list(value)) AS option FROM options GROUP BY ALL
), checks AS (
    SELECT server_id, server_name,
           option['remote admin connections'] = 1 AS remote_admin,
           option['cost threshold for parallelism'] > 5 AS cost_threshold,
           4 * option['max degree of parallelism'] BETWEEN cpu_count AND 2 * cpu_count AS maxdop,
           1024 * option['max server memory (MB)'] < physical_memory_kb AS max_memory,
           [d.recovery_model FOR d IN dbs IF d.database_name = 'model'][1] = 'SIMPLE'
               AS model_simple,
           server_id NOT IN (
               SELECT server_id
               FROM security_principals l JOIN security_principals r USING (server_id, database_id)
               WHERE database_id = 0 AND lower(l.principal_name) = 'builtin\administrators'
                 AND r.principal_name = 'sysadmin' AND list_contains(l.member_of, r.principal_id)
           ) AS builtin_admins,
           data_log_apart, tempdb_apart,
           list_unique(sizes) = 1 AND 4 * len(sizes) BETWEEN cpu_count AND 2 * cpu_count
               AS tempdb_files
    FROM server_inventory LEFT JOIN chosen USING (server_id) LEFT JOIN layouts USING (server_id)
)
SELECT server_id, check_name, server_name, passed
FROM checks UNPIVOT INCLUDE NULLS (passed FOR check_name IN (
    remote_admin, cost_threshold, maxdop, max_memory, model_simple, builtin_admins, data_log_apart,
    tempdb_apart, tempdb_files
))
