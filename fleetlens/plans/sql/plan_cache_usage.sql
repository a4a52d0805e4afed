-- Cache memory per plan type.
SELECT server_id, objtype, count(*) AS plans, sum(size_in_bytes) / 1048576 AS total_mb,
       avg(usecounts) AS avg_use_count,
       count(*) FILTER (usecounts = 1) AS single_use_plans,
       coalesce(sum(size_in_bytes) FILTER (usecounts = 1), 0) / 1048576 AS single_use_mb,
       100 * single_use_mb / nullif(total_mb, 0) AS wasted_pct
FROM cached_plans
GROUP BY server_id, objtype
