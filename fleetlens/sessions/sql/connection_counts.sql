-- Sessions per sample, database and login.
SELECT server_id, captured_at, database_id, lower(login_name) AS login_name, database_name,
       count(DISTINCT session_id) AS connections
FROM session_samples
LEFT JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory)
    USING (server_id, database_id)
WHERE database_id > 0
GROUP BY ALL
