-- The job runs that started in the last week.
WITH runs AS (
    SELECT DISTINCT *,
           try_strptime(printf('%08d %06d', run_date, run_time), '%Y%m%d %H%M%S') AS start_time,
           run_duration // 10000 * 3600 + run_duration % 10000 // 100 * 60 + run_duration % 100
               AS took
    FROM job_history
    WHERE step_name = '(Job outcome)'
)
SELECT server_id, instance_id, job_name, run_status, start_time,
       start_time + to_seconds(took) AS end_time, took::BIGINT AS duration_seconds,
       (took // 86400) || 'd ' || (TIME '00:00' + to_seconds(took)) AS duration_text
FROM runs
JOIN (SELECT server_id, unnest(jobs, max_depth := 2) FROM server_inventory)
    USING (server_id, job_id)
WHERE start_time BETWEEN '2024-03-03 12:00' AND '2024-03-10 12:00'
