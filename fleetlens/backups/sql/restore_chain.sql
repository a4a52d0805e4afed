-- The last sound full backup, its last differential, and the logs that follow without a gap.
WITH backups AS (
    SELECT b.server_id, database_id, d.database_name, backup_set_id, backup_type,
           backup_finish_date, backup_size, is_damaged IS NOT true AS is_sound,
           first_lsn, last_lsn, checkpoint_lsn, differential_base_lsn
    FROM (
        SELECT DISTINCT * FROM backup_sets LEFT JOIN backup_lsns USING (server_id, backup_set_id)
    ) b
    JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
      ON b.server_id = d.server_id AND lower(b.database_name) = lower(d.database_name)
    WHERE backup_type IN ('D', 'I', 'L') AND is_copy_only IS NOT true
      AND backup_finish_date <= '2024-03-10 12:00'
), fulls AS (
    SELECT DISTINCT ON (server_id, database_id) * FROM backups
    WHERE is_sound AND backup_type = 'D'
    ORDER BY backup_finish_date DESC, backup_set_id DESC
), bases AS (
    SELECT * FROM fulls
    UNION ALL (
        SELECT DISTINCT ON (server_id, database_id) b.*
        FROM backups b JOIN fulls f USING (server_id, database_id)
        WHERE b.is_sound AND b.backup_type = 'I' AND b.differential_base_lsn = f.checkpoint_lsn
        ORDER BY b.backup_finish_date DESC, b.backup_set_id DESC
    )
), logs AS (
    SELECT b.*, coalesce(max(last_lsn) OVER (
               PARTITION BY server_id, database_id ORDER BY first_lsn, last_lsn DESC, backup_set_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), base_lsn) AS restored
    FROM backups b
    JOIN (SELECT server_id, database_id, max(last_lsn) AS base_lsn FROM bases GROUP BY ALL)
         USING (server_id, database_id)
    WHERE is_sound AND backup_type = 'L' AND first_lsn IS NOT NULL AND last_lsn > base_lsn
), steps AS (
    SELECT *, max(backup_finish_date) OVER own AS reaches, max(last_lsn) OVER own AS reached_lsn
    FROM (
        SELECT * FROM bases
        UNION ALL
        SELECT * EXCLUDE (restored) FROM logs
        QUALIFY last_lsn > restored AND bool_and(first_lsn <= restored) OVER (
            PARTITION BY server_id, database_id ORDER BY first_lsn
        )
    )
    WINDOW own AS (PARTITION BY server_id, database_id)
)
SELECT server_id, database_id, database_name,
       row_number() OVER (PARTITION BY server_id, database_id ORDER BY backup_type, last_lsn)
           AS step,
       backup_set_id, backup_type, backup_finish_date, backup_size, reaches,
       EXISTS (
           SELECT 1 FROM backups b
           WHERE b.server_id = s.server_id AND b.database_id = s.database_id
             AND coalesce(b.last_lsn > s.reached_lsn, b.backup_finish_date > s.reaches)
       ) AS ends_early
FROM steps s
