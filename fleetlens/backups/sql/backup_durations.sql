-- Differential backups of existing databases, slowest first.
SELECT b.server_id, backup_set_id, database_id, d.database_name, user_name, backup_start_date,
       backup_finish_date,
       date_diff('second', backup_start_date, backup_finish_date) AS duration_seconds,
       row_number() OVER (
           PARTITION BY b.server_id, database_id
           ORDER BY duration_seconds DESC NULLS LAST, backup_set_id
       ) AS duration_rank
FROM (SELECT DISTINCT * FROM backup_sets) b
JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
  ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
WHERE backup_type = 'I'
