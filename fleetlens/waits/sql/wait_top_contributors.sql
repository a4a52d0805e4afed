-- The wait types within the first 95% of each server's latest sample.
WITH waits AS (
    SELECT DISTINCT w.*
    FROM wait_samples w
    LEFT JOIN server_inventory s USING (server_id)
    WHERE captured_at = (SELECT max(captured_at) FROM wait_samples WHERE server_id = w.server_id)
      AND waiting_tasks_count > 0
      AND NOT coalesce(list_contains(s.ignorable_waits, wait_type), false)
), placed AS (
    SELECT server_id, wait_type, waiting_tasks_count AS n,
           wait_time_ms::HUGEINT AS ms, signal_wait_time_ms::HUGEINT AS signal_ms,
           row_number() OVER ranking AS wait_rank,
           sum(wait_time_ms) OVER ranking - wait_time_ms AS ahead,
           sum(wait_time_ms) OVER (PARTITION BY server_id) AS total
    FROM waits
    WINDOW ranking AS (PARTITION BY server_id ORDER BY wait_time_ms DESC, wait_type)
)
SELECT server_id, wait_type, wait_rank,
       round(ms * 0.001, 2) AS wait_s,
       round(signal_ms * 0.001, 2) AS signal_s,
       round((ms - signal_ms) * 0.001, 2) AS resource_s,
       n AS wait_count,
       round(ms * 100000 // total * 0.001, 2) AS pct,
       round(ms * 100 // n * 0.00001, 4) AS avg_wait_s,
       round(signal_ms * 100 // n * 0.00001, 4) AS avg_signal_s,
       round((ms - signal_ms) * 100 // n * 0.00001, 4) AS avg_resource_s
FROM placed
WHERE ahead * 100 < total * 95
