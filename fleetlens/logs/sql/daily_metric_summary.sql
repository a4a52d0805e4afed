-- Daily extremes and means of three findings.
WITH findings AS (
    SELECT *,
           CASE WHEN topic <> 'CPU Utilization' THEN message
                WHEN contains(message, '%') THEN split_part(message, '%', 1) END AS figure,
           CASE WHEN regexp_full_match(figure, ' *[+-]?\d+(\.\d+)? *') THEN figure::DOUBLE END AS v
    FROM monitor_log
    WHERE origin = 'finding'
      AND topic IN ('Batch Requests per Sec', 'Wait Time per Core per Sec', 'CPU Utilization')
), samples AS (
    SELECT server_id, date_trunc('second', logged_at) AS sampled_at,
           max(v) FILTER (topic = 'Batch Requests per Sec') AS batch,
           max(v) FILTER (topic = 'Wait Time per Core per Sec') AS wait,
           max(v) FILTER (topic = 'CPU Utilization') AS cpu
    FROM findings
    GROUP BY ALL
)
SELECT server_id, sampled_at::DATE AS check_day,
       min(batch) AS batch_min, avg(batch) AS batch_avg, max(batch) AS batch_max,
       min(wait) AS wait_min, avg(wait) AS wait_avg, max(wait) AS wait_max,
       min(cpu) AS cpu_min, avg(cpu) AS cpu_avg, max(cpu) AS cpu_max
FROM samples
GROUP BY ALL
