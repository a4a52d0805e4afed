-- The waiting between each server's last two samples.
WITH readings AS (
    SELECT *, dense_rank() OVER (PARTITION BY server_id ORDER BY captured_at DESC) AS age
    FROM (SELECT DISTINCT * FROM wait_samples)
)
SELECT server_id, wait_type, b.captured_at AS sample_time,
       date_diff('second', a.captured_at, b.captured_at) AS sample_seconds,
       b.waiting_tasks_count - a.waiting_tasks_count AS waits,
       round((b.wait_time_ms - a.wait_time_ms) * 0.001, 1) AS wait_seconds,
       round((b.wait_time_ms - a.wait_time_ms)::HUGEINT * 100 // waits * 0.01, 1) AS avg_ms_per_wait
FROM readings a
JOIN readings b USING (server_id, wait_type)
LEFT JOIN server_inventory s USING (server_id)
WHERE a.age = 2 AND b.age = 1 AND waits > 0
  AND NOT coalesce(list_contains(s.ignorable_waits, wait_type), false)
