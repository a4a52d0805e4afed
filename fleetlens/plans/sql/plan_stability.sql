-- Distinct plans per server and query.
SELECT server_id, q.query_hash, count(DISTINCT q.query_plan_hash) AS distinct_plans,
       sum(q.execution_count)::BIGINT AS executions, sum(size_in_bytes) / 1048576 AS total_mb,
       distinct_plans = 1 AS is_stable
FROM (SELECT *, unnest(query_stats) AS q FROM cached_plans)
GROUP BY server_id, q.query_hash
