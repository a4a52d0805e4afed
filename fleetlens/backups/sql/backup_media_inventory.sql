-- Every stripe of every backup.
SELECT DISTINCT server_id, backup_set_id, family_number, database_name,
       CASE backup_type WHEN 'D' THEN 'Database' WHEN 'L' THEN 'Log' END AS type_label,
       backup_start_date, backup_size, physical_device_name, key_algorithm, encryptor_type,
       key_algorithm IS NOT NULL AS is_encrypted,
       compressed_backup_size < backup_size AS is_compressed,
       coalesce(backup_start_date >= '2024-03-03 12:00', false) AS in_last_week
FROM (SELECT *, unnest(media, max_depth := 2) FROM backup_sets)
