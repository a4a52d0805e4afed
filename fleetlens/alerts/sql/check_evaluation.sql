-- The status of every reading of an enabled check.
WITH readings AS (
    SELECT DISTINCT line_id, l.server_id, check_id, check_name, logged_at,
           CASE WHEN regexp_full_match(message, ' *[+-]?\d+(\.\d+)? *') THEN message::DOUBLE END
               AS reading,
           unnest(['CRITICAL', 'WARNING']) AS grade,
           regexp_extract(
               unnest([threshold_critical, threshold_warning]),
               '^ *([<>=]+) *([+-]?\d+(?:\.\d+)?) *$', ['op', 'figure']
           ) AS rule
    FROM monitor_log l
    JOIN (SELECT server_id, unnest(checks, max_depth := 2) FROM server_inventory) c
      ON c.server_id = l.server_id AND c.check_id = l.ref_no
    WHERE origin = 'check' AND enabled
), compared AS (
    SELECT *, reading - try_cast(rule.figure AS DOUBLE) AS excess,
           CASE rule.op
               WHEN '>' THEN excess > 0 WHEN '>=' THEN excess >= 0
               WHEN '<' THEN excess < 0 WHEN '<=' THEN excess <= 0
               WHEN '=' THEN excess = 0 WHEN '<>' THEN excess <> 0 END AS is_met
    FROM readings
)
SELECT line_id, server_id, check_id, check_name, logged_at, reading,
       CASE WHEN reading IS NOT NULL THEN coalesce(min(grade) FILTER (is_met), 'OK') END AS status
FROM compared
GROUP BY line_id, server_id, check_id, check_name, logged_at, reading
