-- The five-minute windows with a mean CPU above 60%, once all readings are in.
WITH readings AS (
    SELECT DISTINCT *, try_cast(split_part(message, '%', 1) AS DECIMAL(30, 9)) AS cpu
    FROM monitor_log
    WHERE origin = 'finding' AND topic = 'CPU Utilization'
      AND regexp_matches(message, '^ *[+-]?\d+(\.\d+)? *%')
)
SELECT server_id, time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, avg(cpu) AS avg_cpu, max(cpu)::DOUBLE AS max_cpu
FROM readings
GROUP BY server_id, window_start
HAVING sum(cpu) > 60 * count(*)
