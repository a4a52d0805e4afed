-- Queries whose most recently used plan takes over one and a half times as long as their best.
WITH plans AS (
    SELECT server_id, database_id, query_id, plan_id,
           weighted_avg(avg_duration, count_executions) AS took, sum(count_executions) AS runs,
           max(last_execution_time) AS last_used
    FROM query_store_stats
    WHERE execution_type = 0
    GROUP BY ALL
)
SELECT server_id, database_id, query_id, plan_id AS current_plan_id,
       first_value(plan_id) OVER (own ORDER BY took, plan_id) AS best_plan_id,
       took AS current_duration, min(took) OVER own AS best_duration,
       (took - best_duration) * runs / 1000000 AS lost_seconds
FROM plans
WINDOW own AS (PARTITION BY server_id, database_id, query_id)
QUALIFY row_number() OVER (own ORDER BY last_used DESC, plan_id DESC) = 1
    AND took > 1.5 * best_duration
