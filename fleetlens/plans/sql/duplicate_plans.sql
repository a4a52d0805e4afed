-- Statements whose query is cached more than once on their server.
SELECT server_id, plan_handle, q.start_offset, q.query_hash, q.query_plan_hash,
       count(*) OVER alike AS plan_count,
       count(DISTINCT q.query_plan_hash) OVER alike AS distinct_plan_count, sql_text
FROM (SELECT *, unnest(query_stats) AS q FROM cached_plans)
WINDOW alike AS (PARTITION BY server_id, q.query_hash)
QUALIFY plan_count > 1
