-- The backups of the last 14 days, each with the time since the one before.
SELECT server_id, backup_set_id, database_name, backup_type, backup_finish_date,
       date_diff('minute', (
           SELECT max(e.backup_finish_date)
           FROM backup_sets e
           WHERE e.server_id = b.server_id AND lower(e.database_name) = lower(b.database_name)
             AND e.backup_finish_date < b.backup_finish_date
       ), backup_finish_date) AS minutes_since_previous,
       date_diff('minute', backup_start_date, backup_finish_date) AS duration_minutes,
       date_diff('second', backup_start_date, backup_finish_date) AS duration_seconds,
       if(duration_seconds = 0, 0, backup_size // duration_seconds // 1048576) AS mb_per_s
FROM (SELECT DISTINCT * FROM backup_sets) b
WHERE database_name IS NOT NULL AND backup_start_date > '2024-02-25 12:00'
