-- The existing bindings, and action 2 on every qualifying check that lacks it.
WITH listed AS (
    SELECT server_id, unnest(checks, max_depth := 2) FROM server_inventory
), bound AS (
    SELECT server_id, check_id, unnest(actions, max_depth := 2) FROM listed
)
SELECT *, false AS is_new FROM bound
UNION ALL
SELECT server_id, check_id, 2, check_name ILIKE '%backup%', coalesce(on_recovery, false),
       repeat_minutes, coalesce(hourly_limit, 60), -4, true
FROM listed
LEFT JOIN (
    FROM bound QUALIFY action_id = min(action_id) OVER (PARTITION BY server_id, check_id)
) USING (server_id, check_id)
ANTI JOIN (FROM bound WHERE action_id = 2) USING (server_id, check_id)
WHERE check_name NOT ILIKE '%dbatools%' AND (
    lower(base_object_type) IN ('job', 'disk')
    OR check_name ILIKE '%backup%'
    OR lower(check_name)
        IN ('blocked process', 'cpu utilistaion', 'number of deadlocks/sec', 'dbachecks failed')
)
