-- The last five progress lines of each recovering database.
WITH progress AS (
    SELECT DISTINCT *, unnest(regexp_extract(
        message,
        '^Recovery of database ''([^'']*)'' \(\d{1,9}\) is (\d{1,9})% complete '
            || '\(approximately (\d{1,9}) seconds remain\)',
        ['database_name', 'done', 'remaining']
    ))
    FROM monitor_log
    WHERE origin = 'errorlog' AND ref_no = 0
)
SELECT server_id, database_name,
       row_number() OVER (
           PARTITION BY server_id, database_name ORDER BY logged_at DESC, line_id DESC
       ) AS line_rank,
       line_id, logged_at, done::INT AS percent_complete, remaining::INT / 60 AS minutes_remaining
FROM progress
WHERE done <> ''
QUALIFY line_rank <= 5
