-- The longest gap between backups of each user database in the last 14 days.
WITH finishes AS (
    SELECT server_id, lower(database_name) AS database_name, backup_finish_date AS finish
    FROM backup_sets
    WHERE backup_finish_date >= '2024-02-25 12:00'
      AND lower(database_name) NOT IN ('master', 'model', 'msdb')
)
SELECT a.server_id, a.database_name,
       date_diff('minute', a.finish, b.finish) AS max_gap_minutes,
       CASE WHEN b.finish IS NOT NULL THEN a.finish END AS gap_start,
       b.finish AS gap_end
FROM finishes a
ASOF LEFT JOIN finishes b
  ON a.server_id = b.server_id AND a.database_name = b.database_name AND a.finish < b.finish
QUALIFY row_number() OVER (
    PARTITION BY a.server_id, a.database_name ORDER BY max_gap_minutes DESC NULLS LAST, a.finish
) = 1
