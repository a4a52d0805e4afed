-- The last outcome of each job without a schedule.
WITH outcomes AS (
    SELECT *, instr(message, ' invoked by User ') AS mark, message[mark + 17:] AS rest,
           instr(rest, '.  The last step to run ') AS stop
    FROM job_history
    WHERE step_id = 0
    QUALIFY row_number() OVER (
        PARTITION BY server_id, job_id ORDER BY run_date DESC, run_time DESC, instance_id DESC
    ) = 1
)
SELECT server_id, job_id, job_name, owner_name, enabled,
       if(description = 'No description available.', '',
          regexp_replace(description, '[\r\n]', '', 'g')) AS description,
       try_strptime(printf('%08d %06d', run_date, run_time), '%Y%m%d %H%M%S') AS last_run,
       CASE WHEN mark > 0 AND stop > 0 THEN left(rest, stop - 1)
            WHEN message IS NOT NULL THEN '' END AS invoked_by
FROM (SELECT server_id, unnest(jobs, max_depth := 2) FROM server_inventory)
LEFT JOIN outcomes USING (server_id, job_id)
WHERE coalesce(len(schedules), 0) = 0
