-- The shortest chain of foreign keys between every two tables that have one.
WITH RECURSIVE links AS (
    SELECT DISTINCT server_id, database_id, k.referenced_object_id AS parent, object_id AS child
    FROM (SELECT *, unnest(foreign_keys) AS k FROM catalog_objects)
    WHERE parent <> child
), walks AS (
    SELECT server_id, database_id, [parent, child] AS trail FROM links
    UNION ALL
    SELECT server_id, database_id, list_append(trail, child)
    FROM walks
    JOIN links USING (server_id, database_id)
    WHERE parent = trail[-1] AND NOT list_contains(trail, child)
)
SELECT server_id, database_id, a.object_id AS root_object_id, b.object_id AS reached_object_id,
       a.schema_name || '.' || a.object_name AS root_table,
       b.schema_name || '.' || b.object_name AS reached_table,
       min(len(trail)) - 1 AS depth
FROM walks
JOIN catalog_objects a USING (server_id, database_id)
JOIN catalog_objects b USING (server_id, database_id)
WHERE a.object_id = trail[1] AND b.object_id = trail[-1]
GROUP BY ALL
