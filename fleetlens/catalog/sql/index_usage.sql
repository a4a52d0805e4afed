-- Reads and updates of every index.
WITH usage AS (
    SELECT server_id, database_id, object_id, i.index_id, object_name, i.index_name,
           coalesce(i.user_seeks, 0) AS user_seeks, coalesce(i.user_scans, 0) AS user_scans,
           coalesce(i.user_lookups, 0) AS user_lookups, coalesce(i.user_updates, 0) AS user_updates
    FROM (SELECT *, unnest(index_defs) AS i FROM catalog_objects)
)
SELECT *, user_seeks + user_scans + user_lookups = 0 AS never_read,
       bool_and(never_read) OVER (PARTITION BY server_id, database_id, object_id)
           AS object_never_read
FROM usage
