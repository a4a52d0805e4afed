-- CPU time of cached statements per user database.
WITH totals AS (
    SELECT server_id, database_id, sum(q.total_worker_time) AS spent
    FROM (SELECT *, unnest(query_stats) AS q FROM cached_plans)
    WHERE database_id > 4 AND database_id <> 32767
    GROUP BY ALL
)
SELECT server_id, database_id, database_name,
       row_number() OVER (own ORDER BY spent DESC, database_id) AS cpu_rank,
       spent::BIGINT AS cpu_time,
       round(spent * 100000 // nullif(sum(spent) OVER own, 0) * 0.001, 2) AS cpu_pct
FROM totals
LEFT JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory)
    USING (server_id, database_id)
WINDOW own AS (PARTITION BY server_id)
