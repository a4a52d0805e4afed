-- The last hour's intervals of normal executions in stored routines.
SELECT server_id, database_id, query_id, plan_id, object_name, interval_start, last_execution_time,
       count_executions, avg_duration, avg_cpu_time, avg_logical_io_reads, query_sql_text
FROM query_store_stats
WHERE object_name IS NOT NULL AND execution_type = 0 AND last_execution_time > '2024-03-10 11:00'
