-- Size, used and free space of the files in each server's latest poll.
SELECT DISTINCT server_id, database_id, file_id, database_name,
       coalesce(filegroup_name, 'LOG') AS filegroup_name,
       rtrim(logical_name, ' ') AS logical_name, rtrim(physical_name, ' ') AS physical_name,
       round(size_pages * 0.0078125, 2) AS size_mb,
       round(used_pages * 0.0078125, 2) AS used_mb,
       round((size_pages - used_pages) * 0.0078125, 2) AS free_mb,
       round((size_pages - used_pages)::HUGEINT * 100000 // nullif(size_pages, 0) * 0.001, 2)
           AS free_pct
FROM file_polls
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id)
