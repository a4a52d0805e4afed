-- The object or partition behind each awaited lock.
WITH awaited AS (
    SELECT DISTINCT server_id, captured_at, session_id, l.lock_owner_address, l.resource_type,
           l.request_mode, l.database_id, l.entity_id, blocking_session_id
    FROM (SELECT *, unnest(lock_requests) AS l FROM session_samples)
    WHERE list_contains([t.resource_address FOR t IN tasks], l.lock_owner_address)
), parts AS (
    SELECT server_id, database_id, object_id, object_name, type_desc,
           unnest(allocations, max_depth := 2)
    FROM catalog_objects
)
SELECT w.*,
       coalesce(o.object_name, p.object_name) AS object_name,
       coalesce(o.type_desc, p.type_desc) AS type_desc,
       p.index_id, p.partition_number, p.row_count
FROM awaited w
LEFT JOIN catalog_objects o
  ON o.server_id = w.server_id AND o.database_id = w.database_id AND o.object_id = w.entity_id
LEFT JOIN parts p
  ON p.server_id = w.server_id AND p.database_id = w.database_id AND o.object_id IS NULL
 AND w.entity_id IN (p.hobt_id, p.allocation_unit_id)
QUALIFY row_number() OVER (
    PARTITION BY w.server_id, captured_at, session_id, lock_owner_address
    ORDER BY p.object_id, p.index_id, p.partition_number
) = 1
