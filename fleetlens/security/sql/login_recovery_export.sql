-- Flags, server roles and mapped users of every login that is not built in.
SELECT server_id, principal_id, principal_name AS login_name, sid,
       principal_type IN ('U', 'G') AS is_windows, is_disabled, is_policy_checked,
       is_expiration_checked,
       coalesce(
           list_min([p.state_desc FOR p IN perms IF p.permission_name = 'CONNECT SQL']), 'REVOKE'
       ) AS connect_state,
       coalesce((
           SELECT string_agg(DISTINCT r.principal_name, ';' ORDER BY r.principal_name)
           FROM security_principals r
           WHERE r.server_id = l.server_id AND r.database_id = 0 AND r.principal_type = 'R'
             AND list_contains(l.member_of, r.principal_id) AND r.principal_name <> 'public'
       ), '') AS server_roles,
       coalesce((
           SELECT string_agg(DISTINCT mapped, ';' ORDER BY mapped)
           FROM (
               SELECT server_id, sid, database_name || ':' || principal_name AS mapped
               FROM security_principals
               JOIN (SELECT server_id, unnest(dbs, max_depth := 2) FROM server_inventory)
                   USING (server_id, database_id)
               WHERE state_desc = 'ONLINE'
           ) u
           WHERE u.server_id = l.server_id AND u.sid = l.sid
       ), '') AS database_users
FROM security_principals l
WHERE database_id = 0 AND principal_type <> 'R'
  AND lower(principal_name) NOT IN ('sa', 'nt authority\system', 'builtin\administrators')
