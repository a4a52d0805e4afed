-- Each server's hundred largest ad hoc plans that were used once.
SELECT server_id,
       row_number() OVER (PARTITION BY server_id ORDER BY size_in_bytes DESC, plan_handle)
           AS size_rank,
       plan_handle, size_in_bytes, sql_text
FROM cached_plans
WHERE objtype = 'Adhoc' AND usecounts = 1
QUALIFY size_rank <= 100
