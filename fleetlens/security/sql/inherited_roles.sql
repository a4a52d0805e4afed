-- Roles that a principal reaches through two or more memberships and not through one.
WITH RECURSIVE memberships AS (
    SELECT DISTINCT server_id, database_id, principal_id AS member, unnest(member_of) AS held
    FROM security_principals
), walks AS (
    SELECT server_id, database_id, [member, held] AS trail FROM memberships
    UNION ALL
    SELECT server_id, database_id, list_append(trail, held)
    FROM walks
    JOIN memberships USING (server_id, database_id)
    WHERE member = trail[-1] AND NOT list_contains(trail, held)
)
SELECT server_id, database_id, p.principal_id, p.principal_name, r.principal_id AS role_id,
       r.principal_name AS role_name, min(len(trail)) - 1 AS depth
FROM walks
JOIN security_principals p USING (server_id, database_id)
JOIN security_principals r USING (server_id, database_id)
WHERE p.principal_id = trail[1] AND r.principal_id = trail[-1] AND r.principal_type = 'R'
GROUP BY ALL
HAVING depth > 1
