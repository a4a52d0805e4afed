-- The statements that recreate each login, in five phases.
WITH principals AS (
    SELECT *, '[' || replace(principal_name, ']', ']]') || ']' AS quoted,
           'N''' || replace(principal_name, '''', '''''') || '''' AS literal
    FROM security_principals
), logins AS (
    SELECT *, [p.state_desc FOR p IN coalesce(perms, []) IF p.permission_name = 'CONNECT SQL']
               AS states
    FROM principals
    WHERE database_id = 0 AND principal_type <> 'R'
      AND lower(principal_name) NOT IN ('sa', 'nt authority\system', 'builtin\administrators')
)
SELECT server_id, principal_id, principal_name, 1 AS phase,
       'CREATE LOGIN ' || quoted || CASE
           WHEN principal_type IN ('U', 'G') THEN ' FROM WINDOWS WITH DEFAULT_DATABASE=[master];'
           WHEN principal_type = 'S' THEN
               ' WITH PASSWORD=<password>, SID=' || sid || ', DEFAULT_DATABASE=[master]'
               || ', CHECK_POLICY=' || if(is_policy_checked, 'ON', 'OFF')
               || ', CHECK_EXPIRATION=' || if(is_expiration_checked, 'ON', 'OFF') || ';'
       END AS statement
FROM logins
UNION ALL
SELECT server_id, principal_id, principal_name, 2,
       if(len(states) = 0, 'REVOKE', 'DENY') || ' CONNECT SQL TO ' || quoted || ';'
FROM logins WHERE len(states) = 0 OR list_contains(states, 'DENY')
UNION ALL
SELECT server_id, principal_id, principal_name, 3, 'ALTER LOGIN ' || quoted || ' DISABLE;'
FROM logins WHERE is_disabled
UNION ALL
SELECT l.server_id, l.principal_id, l.principal_name, 4,
       'EXEC sp_addsrvrolemember @loginame=' || l.literal || ', @rolename=' || r.literal || ';'
FROM logins l JOIN principals r USING (server_id, database_id)
WHERE list_contains(l.member_of, r.principal_id) AND r.principal_type = 'R'
  AND r.principal_name <> 'public'
UNION ALL
SELECT l.server_id, l.principal_id, l.principal_name, 5,
       'USE [' || replace(database_name, ']', ']]') || ']; IF USER_ID(' || u.literal || ') IS NULL'
       || ' CREATE USER ' || u.quoted || ' FOR LOGIN ' || l.quoted
       || ' ELSE ALTER USER ' || u.quoted || ' WITH LOGIN=' || l.quoted || ';'
FROM logins l
JOIN principals u USING (server_id, sid)
JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory) d
  ON d.server_id = u.server_id AND d.database_id = u.database_id AND d.state_desc = 'ONLINE'
