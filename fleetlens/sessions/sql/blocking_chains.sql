-- Each blocked session's leader, found by following one link at a time.
WITH RECURSIVE links AS (
    SELECT DISTINCT server_id, captured_at, session_id, blocking_session_id
    FROM session_samples
    WHERE blocking_session_id > 0 AND blocking_session_id <> session_id
), walks AS (
    SELECT server_id, captured_at, session_id, blocking_session_id AS reached,
           [session_id] AS visited
    FROM links
    UNION ALL
    SELECT w.server_id, w.captured_at, w.session_id, l.blocking_session_id,
           list_append(visited, reached)
    FROM walks w
    JOIN links l
      ON l.server_id = w.server_id AND l.captured_at = w.captured_at AND l.session_id = w.reached
    WHERE NOT list_contains(visited, reached)
), ended AS (
    SELECT w.server_id, w.captured_at, w.session_id, reached AS leader_session_id,
           len(visited) AS depth,
           count(*) OVER (PARTITION BY w.server_id, w.captured_at, reached) AS leader_blocks
    FROM walks w
    ANTI JOIN links l
      ON l.server_id = w.server_id AND l.captured_at = w.captured_at AND l.session_id = w.reached
)
SELECT *, leader_session_id IS NULL AS in_cycle
FROM links
LEFT JOIN ended USING (server_id, captured_at, session_id)
