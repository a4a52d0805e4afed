-- The growth and shrink events among the well-formed trace records.
WITH records AS (
    SELECT DISTINCT line_id, server_id, logged_at, unnest(regexp_extract(
        message,
        '^"?([+-]?\d+)?"?,("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),'
            || '"?([+-]?\d+)?"?,"?([+-]?\d+)?"?$',
        ['class', 'db', 'file', 'micros', 'pages']
    ))
    FROM monitor_log
    WHERE origin = 'trace'
      AND len(string_split(regexp_replace(message, '"[^"]*("|$)', '', 'g'), ',')) = 5
)
SELECT line_id, server_id, try_cast(class AS INT) AS event_class,
       nullif(if(db LIKE '"%"', replace(db[2:-2], '""', '"'), db), '') AS database_name,
       nullif(if(file LIKE '"%"', replace(file[2:-2], '""', '"'), file), '') AS logical_name,
       logged_at AS start_time,
       try_cast(micros AS BIGINT) // 1000 AS duration_ms,
       round(try_cast(pages AS BIGINT) * 0.0078125, 2) AS change_mb
FROM records
WHERE event_class BETWEEN 92 AND 95
