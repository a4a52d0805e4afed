-- Plans of one routine name or with one fragment of text.
SELECT server_id, plan_handle, objtype, object_name, usecounts,
       coalesce(lower(object_name) = 'usp_getmember_0', false) AS name_match,
       coalesce(contains(lower(sql_text), 't.région'), false) AS text_match, sql_text
FROM cached_plans
WHERE name_match OR text_match
