-- Waiting per plan and category.
WITH waits AS (
    SELECT server_id, database_id, query_id, plan_id, w.wait_category,
           sum(w.total_wait_ms)::BIGINT AS wait_ms,
           (sum(wait_ms) OVER (PARTITION BY server_id, database_id, query_id, plan_id))::BIGINT
               AS plan_wait_ms
    FROM (SELECT *, unnest(wait_stats) AS w FROM query_store_stats)
    GROUP BY server_id, database_id, query_id, plan_id, w.wait_category
)
SELECT *, 100 * wait_ms / nullif(plan_wait_ms, 0) AS category_pct,
       dense_rank() OVER (
           PARTITION BY server_id, database_id ORDER BY plan_wait_ms DESC, query_id, plan_id
       ) AS plan_rank
FROM waits
