-- Row or page compression for the mostly scanned partitions of large tables.
WITH parts AS (
    SELECT *, range_scan_count + singleton_lookup_count + leaf_insert_count + leaf_update_count
               + leaf_delete_count + leaf_page_merge_count AS operations
    FROM (SELECT *, unnest(allocations, max_depth := 2) FROM catalog_objects)
    WHERE type_desc = 'USER_TABLE'
    QUALIFY bool_or(index_id < 2 AND used_pages >= 100)
        OVER (PARTITION BY server_id, database_id, object_id)
)
SELECT server_id, database_id, object_id, index_id, partition_number, schema_name, object_name,
       [i.index_name FOR i IN index_defs IF i.index_id = index_id][1] AS index_name,
       round(range_scan_count::HUGEINT * 100000 // operations * 0.001, 2) AS scan_pct,
       round(leaf_update_count::HUGEINT * 100000 // operations * 0.001, 2) AS update_pct,
       100 - 100 * row_sample_kb / nullif(sample_kb, 0) AS row_saving_pct,
       100 - 100 * page_sample_kb / nullif(sample_kb, 0) AS page_saving_pct,
       if(
           update_pct = 0
               OR (update_pct < 20 AND 10 * (row_sample_kb - page_sample_kb) >= sample_kb),
           'Page', 'Row'
       ) AS advice
FROM parts
WHERE 4 * range_scan_count > 3 * operations AND row_saving_pct > 0 AND page_saving_pct > 0
