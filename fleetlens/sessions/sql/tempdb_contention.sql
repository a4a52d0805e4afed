-- Page-latch waits in database 2, by kind of page.
SELECT DISTINCT server_id, captured_at, session_id, t.exec_context_id, t.wait_type,
       t.wait_duration_ms, blocking_session_id, t.resource_description,
       CASE WHEN regexp_full_match(string_split(t.resource_description, ':')[-1], '[0-9]{1,18}')
            THEN string_split(t.resource_description, ':')[-1]::BIGINT END AS page_no,
       CASE WHEN page_no % 8088 = 1 THEN 'Is PFS Page'
            WHEN page_no % 511232 = 2 THEN 'Is GAM Page'
            WHEN page_no % 511232 = 3 THEN 'Is SGAM Page'
            ELSE 'Is Not PFS, GAM, or SGAM page' END AS page_kind
FROM (SELECT *, unnest(tasks) AS t FROM session_samples)
WHERE regexp_matches(t.wait_type, '(?s)^PAGE.*LATCH.') AND starts_with(t.resource_description, '2:')
