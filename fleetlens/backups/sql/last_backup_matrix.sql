-- The last full, differential and two log backups of each online database.
WITH times AS (
    SELECT d.server_id, d.database_id, d.database_name, d.recovery_model,
           max(backup_finish_date) FILTER (backup_type = 'D' AND NOT is_copy_only) AS last_full,
           max(backup_finish_date) FILTER (backup_type = 'I' AND NOT is_copy_only) AS last_diff,
           max(backup_finish_date) FILTER (backup_type = 'L') AS last_log,
           (list(backup_finish_date ORDER BY backup_finish_date DESC NULLS LAST)
               FILTER (backup_type = 'L'))[2] AS second_last_log
    FROM (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
    LEFT JOIN (SELECT DISTINCT * FROM backup_sets) b
      ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
    WHERE d.state_desc = 'ONLINE' AND d.database_name <> 'tempdb'
    GROUP BY ALL
)
SELECT *,
       coalesce(strftime(last_full, '%d/%m/%Y %H:%M'), 'No Full') AS last_full_text,
       coalesce(strftime(last_diff, '%d/%m/%Y %H:%M'), 'No Diff') AS last_diff_text,
       coalesce(strftime(last_log, '%d/%m/%Y %H:%M'), 'No Log') AS last_log_text,
       coalesce(strftime(second_last_log, '%d/%m/%Y %H:%M'), 'No Log') AS second_last_log_text
FROM times
