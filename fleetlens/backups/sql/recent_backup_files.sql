-- The stripes of the last week's backups.
SELECT DISTINCT server_id, backup_set_id, database_name,
       CASE backup_type WHEN 'D' THEN 'Database' WHEN 'L' THEN 'Log' END AS type_label,
       backup_start_date, backup_finish_date, backup_size, family_number, physical_device_name
FROM (SELECT *, unnest(media, max_depth := 2) FROM backup_sets)
WHERE backup_start_date >= '2024-03-03 12:00'
