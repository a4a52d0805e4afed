-- Procedures and functions that mention "lastname".
SELECT server_id, database_id, object_id, schema_name, object_name, type_desc,
       len(string_split(lower(routine_text), 'lastname')) - 1 AS match_count
FROM catalog_objects
WHERE regexp_matches(type_desc, '(PROCEDURE|FUNCTION)$') AND match_count > 0
