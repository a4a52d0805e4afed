-- Runs, failures and durations of each job step.
WITH steps AS (
    SELECT DISTINCT *,
           run_duration // 10000 * 3600 + run_duration % 10000 // 100 * 60 + run_duration % 100
               AS took
    FROM job_history
    WHERE step_id <> 0
)
SELECT server_id, job_id, job_name, step_id, step_name, count(*) AS runs,
       count(*) FILTER (run_status = 0) AS failures,
       avg(took) AS avg_seconds, max(took)::BIGINT AS max_seconds,
       max(try_strptime(printf('%08d %06d', run_date, run_time), '%Y%m%d %H%M%S')) AS last_run
FROM steps
JOIN (SELECT server_id, unnest(jobs, max_depth := 2) FROM server_inventory)
    USING (server_id, job_id)
GROUP BY ALL
