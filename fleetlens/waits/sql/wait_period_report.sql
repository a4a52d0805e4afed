-- The wait types within the first 95% of each period between two samples.
WITH readings AS (
    SELECT DISTINCT * FROM wait_samples
), periods AS (
    SELECT server_id, captured_at AS period_end,
           lag(captured_at) OVER (PARTITION BY server_id ORDER BY captured_at) AS period_start
    FROM (SELECT DISTINCT server_id, captured_at FROM readings)
    QUALIFY period_start IS NOT NULL
), changes AS (
    SELECT p.*, b.wait_type,
           b.waiting_tasks_count - coalesce(a.waiting_tasks_count, 0) AS n,
           (b.wait_time_ms - coalesce(a.wait_time_ms, 0))::HUGEINT AS ms,
           (b.signal_wait_time_ms - coalesce(a.signal_wait_time_ms, 0))::HUGEINT AS signal_ms
    FROM periods p
    JOIN readings b ON b.server_id = p.server_id AND b.captured_at = p.period_end
    LEFT JOIN readings a
      ON a.server_id = p.server_id AND a.captured_at = p.period_start AND a.wait_type = b.wait_type
    LEFT JOIN server_inventory s ON s.server_id = p.server_id
    WHERE ms > 0 AND (n > 0 OR a.wait_type IS NULL)
      AND NOT coalesce(list_contains(s.ignorable_waits, b.wait_type), false)
), placed AS (
    SELECT *,
           sum(ms) OVER (period ORDER BY ms DESC, wait_type) - ms AS ahead,
           sum(ms) OVER period AS total
    FROM changes
    WINDOW period AS (PARTITION BY server_id, period_end)
)
SELECT server_id, period_start, period_end, wait_type,
       round(ms * 0.001, 2) AS wait_s,
       round(signal_ms * 0.001, 2) AS signal_s,
       round((ms - signal_ms) * 0.001, 2) AS resource_s,
       n AS wait_count,
       round(ms * 100000 // total * 0.001, 2) AS pct,
       round(ms * 100 // nullif(n, 0) * 0.00001, 4) AS avg_wait_s,
       round(signal_ms * 100 // nullif(n, 0) * 0.00001, 4) AS avg_signal_s,
       round((ms - signal_ms) * 100 // nullif(n, 0) * 0.00001, 4) AS avg_resource_s
FROM placed
WHERE ahead * 100 < total * 95
