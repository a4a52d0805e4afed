-- Each database's size at the last poll of every day, beside the backups that finished that day.
WITH polls AS (
    SELECT server_id, lower(database_name) AS database_name, captured_at::DATE AS storage_date,
           captured_at, file_type, size_pages
    FROM (SELECT DISTINCT * FROM file_polls)
), last_polls AS (
    SELECT * FROM polls
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id, database_name, storage_date)
), sizes AS (
    SELECT server_id, database_name, storage_date,
           coalesce(sum(size_pages) FILTER (file_type = 'ROWS'), 0) / 128 AS data_mb,
           coalesce(sum(size_pages) FILTER (file_type = 'LOG'), 0) / 128 AS log_mb
    FROM last_polls
    GROUP BY ALL
), backups AS (
    SELECT server_id, lower(database_name) AS database_name,
           backup_finish_date::DATE AS storage_date, count(*) AS backup_count,
           sum(coalesce(compressed_backup_size, backup_size)) / 1048576 AS backup_mb
    FROM (SELECT DISTINCT * FROM backup_sets)
    WHERE database_name IS NOT NULL AND backup_finish_date IS NOT NULL
    GROUP BY ALL
)
SELECT server_id, database_name, storage_date, data_mb, log_mb,
       coalesce(backup_count, 0) AS backup_count, coalesce(backup_mb, 0) AS backup_mb
FROM sizes FULL JOIN backups USING (server_id, database_name, storage_date)
