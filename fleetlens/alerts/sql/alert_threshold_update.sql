-- All checks after the log-backup and blocking updates.
WITH updated AS (
    SELECT server_id, c, c.check_id, c.check_name, c.check_name ILIKE '%log backup%' AS on_logs,
           if(on_logs, '>25', c.threshold_warning) AS threshold_warning,
           if(c.check_id = -2, '>5', if(on_logs, '>60', c.threshold_critical))
               AS threshold_critical,
           if(on_logs, 5, c.frequency_minutes) AS frequency_minutes,
           on_logs OR c.check_id = -2 OR c.enabled AS enabled,
           if(on_logs, true, c.user_modified) AS user_modified
    FROM (SELECT server_id, unnest(checks) AS c FROM server_inventory)
)
SELECT * EXCLUDE (c, on_logs),
       threshold_warning IS DISTINCT FROM c.threshold_warning
           OR threshold_critical IS DISTINCT FROM c.threshold_critical
           OR frequency_minutes IS DISTINCT FROM c.frequency_minutes
           OR enabled IS DISTINCT FROM c.enabled
           OR user_modified IS DISTINCT FROM c.user_modified AS changed
FROM updated
