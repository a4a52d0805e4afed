-- Memory split and degree of parallelism per server.
WITH hosts AS (
    SELECT *, round(physical_memory_kb::HUGEINT * 1000 // 1048576 * 0.001, 2) AS memory_gb,
           floor(0.75 * cpu_count) AS overall, cpu_count // numa_nodes AS per_node,
           if(overall > per_node, floor(0.75 * per_node), overall)::INT AS workers
    FROM server_inventory
)
SELECT server_id, server_name, memory_gb,
       round(1 + 0.25 * greatest(memory_gb - 4, 0) - 0.125 * greatest(memory_gb - 16, 0), 2)
           AS os_gb,
       memory_gb - os_gb AS database_gb,
       (0.75 * database_gb - 0.65 * greatest(database_gb - 4, 0)
           - 0.05 * greatest(database_gb - 64, 0))::DOUBLE AS plan_cache_gb,
       if(cpu_count <= 4, 0, least(workers - workers % 2, 8)) AS maxdop
FROM hosts
