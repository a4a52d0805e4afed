-- Cached pages per database, against the server's pool.
WITH cached AS (
    SELECT server_id, database_id, sum(a.cached_pages)::BIGINT AS buffer_pages
    FROM (SELECT *, unnest(allocations) AS a FROM catalog_objects)
    GROUP BY ALL
), pools AS (
    SELECT server_id, max(cntr_value) AS pool
    FROM (SELECT server_id, unnest(counters, max_depth := 2) FROM server_inventory)
    WHERE regexp_matches(object_name, '(?i)Buffer Manager *$')
      AND regexp_full_match(counter_name, '(?i)Database Pages *')
    GROUP BY ALL
)
SELECT server_id, database_id,
       if(database_id = 32767, 'Resource DB', database_name) AS database_name,
       buffer_pages, buffer_pages // 128 AS buffer_mb,
       round(buffer_pages::HUGEINT * 1000000 // nullif(pool, 0) * 0.0001, 3) AS buffer_pct
FROM cached
LEFT JOIN pools USING (server_id)
LEFT JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory)
    USING (server_id, database_id)
WHERE buffer_pages > 0
