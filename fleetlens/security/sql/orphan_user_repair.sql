-- Orphaned users with the login of the same name.
SELECT u.server_id, u.database_id, u.principal_id, u.principal_name AS user_name, u.sid AS old_sid,
       l.principal_name AS login_name, l.sid AS new_sid
FROM security_principals u
JOIN security_principals l
  ON l.server_id = u.server_id AND l.database_id = 0
 AND lower(strip_accents(l.principal_name)) = lower(strip_accents(u.principal_name))
WHERE u.database_id > 0 AND u.authentication_type = 'INSTANCE' AND NOT EXISTS (
    FROM security_principals WHERE server_id = u.server_id AND database_id = 0 AND sid = u.sid
)
QUALIFY row_number() OVER (
    PARTITION BY u.server_id, u.database_id, u.principal_id ORDER BY l.principal_id
) = 1
