-- The 25 largest waits of each server's latest sample.
WITH waits AS (
    SELECT DISTINCT w.*
    FROM wait_samples w
    LEFT JOIN server_inventory s USING (server_id)
    WHERE captured_at = (SELECT max(captured_at) FROM wait_samples WHERE server_id = w.server_id)
      AND NOT coalesce(list_contains(s.ignorable_waits, wait_type), false)
)
SELECT server_id,
       row_number() OVER (own ORDER BY wait_time_ms DESC, wait_type) AS wait_rank,
       wait_type, captured_at AS sample_time, wait_time_ms, waiting_tasks_count,
       round(wait_time_ms::HUGEINT * 10000 // nullif(sum(wait_time_ms) OVER own, 0) * 0.01, 1)
           AS pct_wait_time,
       coalesce(round(wait_time_ms::HUGEINT * 100 // nullif(waiting_tasks_count, 0) * 0.01, 1), 0)
           AS avg_wait_ms
FROM waits
WINDOW own AS (PARTITION BY server_id)
QUALIFY wait_rank <= 25
