-- Stored queries that mention "member".
SELECT server_id, database_id, query_id, query_sql_text,
       sum(count_executions)::BIGINT AS executions, max(last_execution_time) AS last_execution_time
FROM query_store_stats
WHERE query_sql_text ILIKE '%member%'
GROUP BY ALL
