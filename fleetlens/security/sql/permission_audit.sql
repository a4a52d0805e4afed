-- Access held directly, through a role and through public.
WITH users AS (
    SELECT u.*, l.principal_name AS login_name,
           MAP {'S': 'SQL User', 'U': 'Windows User', 'G': 'Windows Group'}[u.principal_type]
               AS user_type
    FROM security_principals u
    LEFT JOIN security_principals l
      ON l.server_id = u.server_id AND l.database_id = 0 AND l.sid = u.sid
    WHERE u.database_id > 0 AND user_type IS NOT NULL
      AND u.principal_name NOT IN ('sys', 'INFORMATION_SCHEMA')
), holders AS (
    SELECT server_id, database_id, user_type, principal_name AS user_name, login_name,
           NULL AS role_name, perms
    FROM users
    UNION ALL
    SELECT server_id, database_id, user_type, u.principal_name, login_name, r.principal_name,
           r.perms
    FROM users u
    JOIN security_principals r USING (server_id, database_id)
    WHERE r.principal_type = 'R' AND list_contains(u.member_of, r.principal_id)
    UNION ALL
    SELECT server_id, database_id, '{All Users}', '{All Users}', '{All Users}', 'public', perms
    FROM security_principals
    WHERE database_id > 0 AND principal_type = 'R' AND principal_name = 'public'
), held AS (
    SELECT * EXCLUDE (perms), unnest(if(len(perms) > 0, perms, [NULL])) AS p FROM holders
)
SELECT DISTINCT h.* EXCLUDE (p), p.permission_name, p.state_desc,
       if(p.class_desc = 'OBJECT_OR_COLUMN', o.type_desc, p.class_desc) AS object_type,
       o.schema_name,
       if(p.class_desc = 'SCHEMA', p.schema_name, coalesce(o.object_name, t.principal_name))
           AS object_name,
       [c.column_name FOR c IN o.column_defs IF c.column_id = p.minor_id][1] AS column_name
FROM held h
LEFT JOIN catalog_objects o
  ON o.server_id = h.server_id AND o.database_id = h.database_id AND o.object_id = p.major_id
 AND p.class_desc = 'OBJECT_OR_COLUMN'
LEFT JOIN security_principals t
  ON t.server_id = h.server_id AND t.database_id = h.database_id AND t.principal_id = p.major_id
 AND p.class_desc = 'DATABASE_PRINCIPAL'
WHERE user_type <> '{All Users}' OR NOT o.is_ms_shipped
