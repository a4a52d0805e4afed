-- The last hour's normal executions in stored routines, per plan.
SELECT server_id, database_id, query_id, plan_id, object_name,
       sum(count_executions)::BIGINT AS executions,
       avg(s.avg_duration) AS avg_duration,
       avg(s.avg_cpu_time) AS avg_cpu_time,
       avg(s.avg_logical_io_reads) AS avg_logical_io_reads,
       weighted_avg(s.avg_duration, count_executions) AS weighted_duration,
       weighted_avg(s.avg_cpu_time, count_executions) AS weighted_cpu_time,
       weighted_avg(s.avg_logical_io_reads, count_executions) AS weighted_logical_io_reads,
       min(query_sql_text) AS query_sql_text
FROM query_store_stats s
WHERE object_name IS NOT NULL AND execution_type = 0 AND last_execution_time > '2024-03-10 11:00'
GROUP BY ALL
