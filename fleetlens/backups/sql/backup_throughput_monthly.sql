-- Monthly speed of large full backups. Speeds are kept in units of 1e-15 MB/s until the end.
WITH speeds AS (
    SELECT DISTINCT server_id, backup_set_id, backup_finish_date,
           date_diff('second', backup_start_date, backup_finish_date) AS took,
           backup_size::HUGEINT * 1_000_000_000_000_000 // took // 1048576 AS speed
    FROM backup_sets
    WHERE backup_type = 'D' AND backup_size > 5368709120 AND took > 1
)
SELECT server_id,
       year(backup_finish_date) AS backup_year, month(backup_finish_date) AS backup_month,
       count(*) AS backups,
       round(sum(speed) // count(*) // 1_000_000_000_000 * 0.001, 2) AS avg_mb_per_s,
       round(min(speed) // 1_000_000_000_000 * 0.001, 2) AS min_mb_per_s,
       round(max(speed) // 1_000_000_000_000 * 0.001, 2) AS max_mb_per_s
FROM speeds
GROUP BY ALL
