-- The changes between consecutive readings of each wait type, once all readings are in.
SELECT server_id, wait_type, captured_at, lag(captured_at) OVER readings AS previous_at,
       waiting_tasks_count - lag(waiting_tasks_count) OVER readings AS waits,
       wait_time_ms - lag(wait_time_ms) OVER readings AS wait_ms,
       signal_wait_time_ms - lag(signal_wait_time_ms) OVER readings AS signal_ms,
       wait_ms / nullif(waits, 0) AS avg_ms_per_wait
FROM (SELECT DISTINCT * FROM wait_samples)
WINDOW readings AS (PARTITION BY server_id, wait_type ORDER BY captured_at)
QUALIFY waits > 0 AND wait_ms > 0
