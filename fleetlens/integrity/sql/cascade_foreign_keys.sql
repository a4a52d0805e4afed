-- Foreign keys that point at log tables.
WITH named AS (
    SELECT server_id, database_id, object_id, object_name, type_desc,
           schema_name || '.' || object_name AS table_name, unnest(column_defs, max_depth := 2)
    FROM catalog_objects
)
SELECT k.server_id, k.database_id, k.object_id, fk_name, k.column_id,
       child.table_name AS child_table, child.column_name AS child_column,
       parent.table_name AS parent_table, parent.column_name AS parent_column
FROM (SELECT *, unnest(foreign_keys, max_depth := 2) FROM catalog_objects) k
JOIN named child USING (server_id, database_id, object_id, column_id)
JOIN named parent
  ON parent.server_id = k.server_id AND parent.database_id = k.database_id
 AND parent.object_id = referenced_object_id AND parent.column_id = referenced_column_id
WHERE parent.type_desc = 'USER_TABLE' AND regexp_matches(parent.object_name, '(?is)^log.')
