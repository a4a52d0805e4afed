-- The last restorable full backup of each database.
WITH fulls AS (
    SELECT *
    FROM (SELECT *, unnest(media, max_depth := 2) FROM backup_sets)
    WHERE backup_type = 'D' AND device_type <> 7
    QUALIFY row_number() OVER (
        PARTITION BY server_id, lower(database_name) ORDER BY backup_set_id DESC, family_number
    ) = 1
)
SELECT d.server_id, d.database_id, d.database_name,
       backup_set_id IS NOT NULL AS has_full, backup_set_id, user_name, backup_finish_date,
       round(backup_size::HUGEINT * 1000 // 1048576 * 0.001, 2) AS size_mb,
       date_diff('minute', backup_start_date, backup_finish_date) AS duration_minutes,
       DATE '2024-03-10' - backup_finish_date::DATE AS age_days,
       physical_device_name AS backup_location,
       CASE WHEN has_full THEN coalesce(
           list_contains([lower(f) FOR f IN backup_files], lower(physical_device_name)), false
       ) END AS file_exists
FROM (SELECT server_id, backup_files, unnest(dbs, max_depth := 2) FROM server_inventory) d
LEFT JOIN fulls b ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
WHERE d.database_name <> 'tempdb'
