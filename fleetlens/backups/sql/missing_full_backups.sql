-- Each server's databases without a restorable full backup.
WITH missing AS (
    SELECT *
    FROM (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
    WHERE database_name <> 'tempdb' AND NOT EXISTS (
        FROM (SELECT *, unnest(media, max_depth := 2) FROM backup_sets) b
        WHERE b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
          AND backup_type = 'D' AND device_type <> 7
    )
)
SELECT server_id, server_name, database_id, coalesce(database_name, '- None -') AS database_name
FROM server_inventory
LEFT JOIN missing USING (server_id)
