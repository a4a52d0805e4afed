-- Tasks per sample and user scheduler.
SELECT server_id, captured_at, t.scheduler_id,
       count(*) AS current_tasks,
       count(*) FILTER (t.task_state = 'RUNNABLE') AS runnable_tasks,
       count(*) FILTER (t.task_state = 'RUNNING') AS running_tasks,
       count(*) FILTER (t.task_state = 'SUSPENDED') AS suspended_tasks
FROM (SELECT *, unnest(tasks) AS t FROM (SELECT DISTINCT * FROM session_samples))
WHERE t.scheduler_id < 255
GROUP BY ALL
