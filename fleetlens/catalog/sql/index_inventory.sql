-- Every index with its columns and size.
WITH indexes AS (
    SELECT server_id, database_id, object_id, schema_name, object_name,
           len(index_defs) AS index_count, unnest(index_defs, max_depth := 2)
    FROM catalog_objects
), lists AS (
    SELECT server_id, database_id, object_id, index_id,
           string_agg(column_name, ', ' ORDER BY index_column_id) FILTER (NOT is_included)
               AS key_columns,
           string_agg(column_name, ', ' ORDER BY index_column_id) FILTER (is_included)
               AS included_columns
    FROM (SELECT *, unnest(index_columns, max_depth := 2) FROM indexes)
    JOIN (
        SELECT server_id, database_id, object_id, unnest(column_defs, max_depth := 2)
        FROM catalog_objects
    ) USING (server_id, database_id, object_id, column_id)
    GROUP BY ALL
), sizes AS (
    SELECT server_id, database_id, object_id, a.index_id, sum(a.used_pages * 8)::BIGINT AS size_kb
    FROM (SELECT *, unnest(allocations) AS a FROM catalog_objects)
    GROUP BY ALL
)
SELECT server_id, database_id, object_id, index_id, schema_name, object_name, index_name,
       index_type, key_columns, included_columns, index_count, size_kb
FROM indexes
LEFT JOIN lists USING (server_id, database_id, object_id, index_id)
LEFT JOIN sizes USING (server_id, database_id, object_id, index_id)
