-- The latest backup of each database and type, with the averages of its history.
WITH latest AS (
    SELECT server_id, lower(database_name) AS name_key, backup_type, backup_set_id,
           backup_start_date, is_copy_only, has_backup_checksums, is_damaged,
           date_diff('second', backup_start_date, backup_finish_date) AS duration_seconds,
           round(
               (backup_size - compressed_backup_size)::HUGEINT * 10000
                   // nullif(backup_size, 0) * 0.01,
               1
           ) AS compression_pct,
           if(key_algorithm IS NULL, 'No', concat(upper(key_algorithm), ' by ', encryptor_type))
               AS encryption,
           CASE WHEN list_sort(media)[1].device_type IN (2, 102) THEN 'DISK'
                WHEN list_sort(media)[1].device_type IN (5, 105) THEN 'TAPE'
                WHEN list_sort(media)[1].device_type = 9 THEN 'URL' END AS device_class,
           count(*) FILTER (backup_start_date BETWEEN '2024-02-09 12:00' AND '2024-03-10 12:00')
               OVER history AS backups_30d,
           avg(duration_seconds) OVER history AS avg_duration_seconds,
           avg(compressed_backup_size / 1048576) OVER history AS avg_compressed_mb
    FROM (SELECT DISTINCT * FROM backup_sets)
    WHERE backup_type IS NOT NULL AND backup_start_date IS NOT NULL
    WINDOW history AS (PARTITION BY server_id, lower(database_name), backup_type)
    QUALIFY row_number() OVER (history ORDER BY backup_start_date DESC, backup_set_id DESC) = 1
)
SELECT d.server_id, d.database_id, d.database_name,
       d.recovery_model <> 'SIMPLE' AS needs_log_backup,
       b.* EXCLUDE (server_id, name_key)
FROM (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
LEFT JOIN latest b ON b.server_id = d.server_id AND b.name_key = lower(d.database_name)
