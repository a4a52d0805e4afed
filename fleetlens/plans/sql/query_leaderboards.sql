-- Each server's twenty costliest statements on four boards.
WITH scores AS (
    SELECT *,
           unnest(['total_worker_time', 'total_logical_reads', 'total_physical_reads',
                   'total_logical_writes']) AS board,
           unnest([total_worker_time, total_logical_reads, total_physical_reads,
                   total_logical_writes]) AS total,
           date_diff('minute', creation_time, TIMESTAMP '2024-03-10 12:00') AS age_minutes,
           date_diff('second', creation_time, TIMESTAMP '2024-03-10 12:00') AS age_seconds
    FROM (SELECT *, unnest(query_stats, max_depth := 2) FROM cached_plans)
)
SELECT server_id, board,
       row_number() OVER (
           PARTITION BY server_id, board ORDER BY total DESC, plan_handle, start_offset
       ) AS board_rank,
       plan_handle, start_offset, database_name, sql_text, query_plan_hash, total, execution_count,
       total // execution_count AS avg_per_execution,
       total_worker_time // execution_count AS avg_worker_time,
       total_elapsed_time // execution_count AS avg_elapsed_time,
       age_minutes,
       execution_count // nullif(age_seconds, 0) AS calls_per_second,
       total // nullif(age_minutes, 0) AS total_per_minute
FROM scores
LEFT JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory)
    USING (server_id, database_id)
QUALIFY board_rank <= 20
