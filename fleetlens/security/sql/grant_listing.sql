-- Object permissions as text.
SELECT DISTINCT server_id, database_id, principal_id, principal_name,
       concat_ws(
           ' ', regexp_replace(upper(p.state_desc), '^GRANT_WITH_GRANT_OPTION$', 'GRANT_WGO'),
           upper(p.permission_name), 'ON', schema_name || '.' || object_name, 'TO', principal_name
       ) AS grant_text
FROM (SELECT *, unnest(perms) AS p FROM security_principals)
JOIN catalog_objects USING (server_id, database_id)
WHERE database_id > 0 AND object_id = p.major_id
  AND p.class_desc = 'OBJECT_OR_COLUMN' AND p.permission_name <> 'CONNECT'
