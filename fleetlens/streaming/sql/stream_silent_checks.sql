-- The gaps between the readings of each watched check that exceed its frequency, once all are in.
WITH watched AS (
    SELECT server_id, c.check_id, c.check_name, c.frequency_minutes
    FROM (SELECT server_id, unnest(checks) AS c FROM server_inventory)
    WHERE c.enabled AND c.frequency_minutes > 0
), readings AS (
    SELECT DISTINCT server_id, ref_no AS check_id, logged_at
    FROM monitor_log
    WHERE origin = 'check' AND logged_at <= TIMESTAMP '2024-03-10 12:00'
), gaps AS (
    SELECT server_id, check_id, logged_at AS last_seen_at, check_name, frequency_minutes,
           logged_at + to_minutes(frequency_minutes) AS due_at,
           lead(logged_at) OVER (PARTITION BY server_id, check_id ORDER BY logged_at) AS resumed_at
    FROM watched LEFT JOIN readings USING (server_id, check_id)
)
SELECT * FROM gaps
WHERE last_seen_at IS NULL OR due_at < coalesce(resumed_at, TIMESTAMP '2024-03-10 12:00')
