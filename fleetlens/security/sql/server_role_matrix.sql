-- Fixed server roles and CONTROL SERVER per login.
WITH logins AS (
    SELECT *,
           coalesce(len([
               p FOR p IN perms
               IF p.class_desc = 'SERVER' AND p.permission_name = 'CONTROL SERVER'
                   AND p.state_desc = 'GRANT'
           ]), 0) > 0 AS controls,
           (
               SELECT list(r.principal_name)
               FROM security_principals r
               WHERE r.server_id = l.server_id AND r.database_id = 0 AND r.principal_type = 'R'
                 AND list_contains(l.member_of, r.principal_id) AND NOT l.is_disabled
           ) AS held
    FROM security_principals l
    WHERE database_id = 0 AND principal_type <> 'R'
)
SELECT server_id, principal_id, principal_name, principal_type,
       if('public' IN held, 'Y', 'N') AS in_public,
       if('sysadmin' IN held, 'Y', 'N') AS in_sysadmin,
       if('securityadmin' IN held, 'Y', 'N') AS in_securityadmin,
       if('serveradmin' IN held, 'Y', 'N') AS in_serveradmin,
       if('setupadmin' IN held, 'Y', 'N') AS in_setupadmin,
       if('processadmin' IN held, 'Y', 'N') AS in_processadmin,
       if('diskadmin' IN held, 'Y', 'N') AS in_diskadmin,
       if('dbcreator' IN held, 'Y', 'N') AS in_dbcreator,
       if('bulkadmin' IN held, 'Y', 'N') AS in_bulkadmin,
       if(controls, 'Y', 'N') AS control_server
FROM logins
WHERE NOT is_disabled OR controls
