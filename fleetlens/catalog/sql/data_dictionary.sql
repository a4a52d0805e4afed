-- Every column of every user table.
SELECT server_id, database_id, object_id, c.column_id,
       schema_name || '.' || object_name AS table_name, description AS table_description,
       c.column_name, c.data_type, c.description AS column_description
FROM (SELECT *, unnest(column_defs) AS c FROM catalog_objects)
WHERE type_desc = 'USER_TABLE'
