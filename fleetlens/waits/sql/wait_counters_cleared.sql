-- When the counters behind each sample were cleared.
SELECT DISTINCT server_id, captured_at, wait_time_ms,
       captured_at - to_microseconds(wait_time_ms // 1000 * 1000000) AS cleared_at,
       CASE WHEN wait_time_ms < 1000 THEN wait_time_ms || ' ms'
            WHEN wait_time_ms <= 60000 THEN (wait_time_ms // 1000) || ' seconds'
            WHEN wait_time_ms <= 3600000 THEN (wait_time_ms // 60000) || ' minutes'
            WHEN wait_time_ms <= 86400000 THEN (wait_time_ms // 3600000) || ' hours'
            ELSE (wait_time_ms // 86400000) || ' days' END AS since_cleared
FROM wait_samples
WHERE wait_type = 'SQLTRACE_INCREMENTAL_FLUSH_SLEEP'
