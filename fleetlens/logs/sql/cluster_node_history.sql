-- The NETBIOS lines of the five newest error logs.
SELECT DISTINCT line_id, server_id, ref_no AS archive_no, logged_at,
       CASE WHEN len(string_split(message, '''')) > 2 THEN split_part(message, '''', 2) END
           AS node_name,
       message
FROM monitor_log
WHERE origin = 'errorlog' AND ref_no BETWEEN 0 AND 4 AND message ILIKE '%netbios%'
