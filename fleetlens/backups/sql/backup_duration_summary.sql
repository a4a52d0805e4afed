-- The last month's backup times per database and type.
WITH timed AS (
    SELECT DISTINCT *, date_diff('second', backup_start_date, backup_finish_date) AS took
    FROM backup_sets
    WHERE backup_start_date >= '2024-02-10 12:00' AND backup_type IS NOT NULL AND took IS NOT NULL
)
SELECT b.server_id, database_id, backup_type, d.database_name,
       count(*) AS backups, avg(took) AS avg_seconds, max(took) AS max_seconds,
       first(backup_set_id ORDER BY took DESC, backup_set_id) AS slowest_backup_set_id,
       CASE WHEN max(took) >= 0 THEN format(
           '{} hs {} mins {} secs', max(took) // 3600, max(took) % 3600 // 60, max(took) % 60
       ) END AS max_elapsed
FROM timed b
JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
  ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
GROUP BY ALL
