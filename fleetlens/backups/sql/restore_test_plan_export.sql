-- Per server and storage, the databases whose latest full backup lies there.
WITH latest AS (
    SELECT *
    FROM backup_sets
    WHERE backup_type = 'D'
    QUALIFY backup_start_date
        = max(backup_start_date) OVER (PARTITION BY server_id, lower(database_name))
), stored AS (
    SELECT DISTINCT d.server_id, d.server_name, d.database_name,
           if(device_type = 9, 'URL', 'DISK') AS storage
    FROM (SELECT server_id, server_name, unnest(dbs, max_depth := 2) FROM server_inventory) d
    JOIN (SELECT *, unnest(media, max_depth := 2) FROM latest) b
      ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
    WHERE device_type IN (2, 102, 9)
)
SELECT server_id, storage,
       string_agg(database_name, ',' ORDER BY database_name) AS database_list,
       count(*) AS database_count,
       format('{}.RestorePlan.{}.20240310.csv', server_name, if(storage = 'URL', 'Cloud', 'Local'))
           AS plan_name
FROM stored
GROUP BY server_id, server_name, storage
