-- Rows and space of application tables, per filegroup.
SELECT server_id, database_id, object_id, a.filegroup_name, schema_name, object_name,
       coalesce(sum(a.row_count) FILTER (a.index_id < 2), 0)::BIGINT AS row_count,
       (sum(a.total_pages) // 128)::BIGINT AS total_mb,
       (sum(a.used_pages) // 128)::BIGINT AS used_mb,
       (sum(a.total_pages - a.used_pages) // 128)::BIGINT AS unused_mb
FROM (SELECT *, unnest(allocations) AS a FROM catalog_objects)
WHERE type_desc = 'USER_TABLE' AND NOT is_ms_shipped AND object_id > 255
  AND object_name NOT ILIKE 'dt%'
GROUP BY ALL
