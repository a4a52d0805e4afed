-- The share of updates and scans on each index partition.
SELECT server_id, database_id, object_id, index_id, partition_number, a.object_name, index_name,
       index_type,
       range_scan_count + singleton_lookup_count + leaf_insert_count + leaf_update_count
           + leaf_delete_count + leaf_page_merge_count AS operations,
       100 * leaf_update_count / operations AS update_pct,
       100 * range_scan_count / operations AS scan_pct
FROM (SELECT *, unnest(allocations, max_depth := 2) FROM catalog_objects) a
JOIN (SELECT *, unnest(index_defs, max_depth := 2) FROM catalog_objects)
    USING (server_id, database_id, object_id, index_id)
WHERE a.type_desc = 'USER_TABLE' AND operations <> 0
