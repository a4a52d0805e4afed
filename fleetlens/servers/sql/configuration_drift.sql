-- Watched settings beside the fleet's usual value.
WITH watched AS (
    SELECT *, count(setting_value) OVER (PARTITION BY setting_name, setting_value) AS servers
    FROM (SELECT server_id, unnest(settings, max_depth := 2) FROM server_inventory)
    WHERE starts_with(setting_name, 'SQLArg') OR setting_name IN (
        'cost threshold for parallelism', 'max worker threads', 'max degree of parallelism',
        'remote admin connections', 'max server memory (MB)', 'xp_cmdshell',
        'Ole Automation Procedures', 'Agent XPs'
    )
)
SELECT server_id, setting_name, setting_value,
       first_value(setting_value) OVER (fleet ORDER BY servers DESC, setting_value) AS usual_value,
       count(DISTINCT setting_value) OVER fleet AS distinct_values,
       setting_value IS DISTINCT FROM usual_value AS differs
FROM watched
WINDOW fleet AS (PARTITION BY setting_name)
