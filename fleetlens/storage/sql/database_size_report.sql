-- Data and log space of every listed database.
WITH files AS (
    SELECT DISTINCT * FROM file_polls
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id)
), pages AS (
    SELECT d.server_id, d.database_id, d.database_name, state_desc, recovery_model,
           coalesce(sum(size_pages) FILTER (file_type = 'ROWS'), 0) AS data_size,
           coalesce(sum(used_pages) FILTER (file_type = 'ROWS'), 0) AS data_used,
           coalesce(sum(size_pages) FILTER (file_type = 'LOG'), 0) AS log_size,
           coalesce(sum(used_pages) FILTER (file_type = 'LOG'), 0) AS log_used
    FROM (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
    LEFT JOIN files f
      ON f.server_id = d.server_id AND f.database_id = d.database_id AND state_desc = 'ONLINE'
    GROUP BY ALL
), allocated AS (
    SELECT server_id, database_id, sum(list_sum([a.total_pages FOR a IN allocations])) AS taken
    FROM catalog_objects
    GROUP BY ALL
)
SELECT server_id, database_id, database_name, state_desc, recovery_model,
       round(data_size * 0.0078125, 2) AS data_mb,
       round(data_used * 0.0078125, 2) AS data_used_mb,
       round((data_size - data_used) * 0.0078125, 2) AS data_free_mb,
       round((data_free_mb * 10000000)::HUGEINT // nullif(data_mb * 100, 0)::HUGEINT * 0.001, 2)
           AS data_free_pct,
       round(log_size * 0.0078125, 2) AS log_mb,
       round(log_used * 0.0078125, 2) AS log_used_mb,
       round((log_size - log_used) * 0.0078125, 2) AS log_free_mb,
       round((log_free_mb * 10000000)::HUGEINT // nullif(log_mb * 100, 0)::HUGEINT * 0.001, 2)
           AS log_free_pct,
       data_mb + log_mb AS total_mb,
       round(greatest(data_size - coalesce(taken, 0), 0) * 0.0078125, 2) AS unallocated_mb
FROM pages
LEFT JOIN allocated USING (server_id, database_id)
