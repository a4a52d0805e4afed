-- Each poll of a file beside its next one.
SELECT server_id, database_id, file_id, captured_at AS poll_date, database_name, logical_name,
       physical_name,
       size_pages / 128 AS previous_mb,
       lead(size_pages) OVER polls / 128 AS new_mb,
       new_mb - previous_mb AS growth_mb,
       growth_mb > 0 AS is_growth,
       (lead(captured_at) OVER polls)::DATE - captured_at::DATE AS period_days,
       (size_pages - used_pages) / 128 AS free_mb,
       100 * free_mb / nullif(previous_mb, 0) AS free_pct
FROM (SELECT DISTINCT * FROM file_polls)
WINDOW polls AS (PARTITION BY server_id, database_id, file_id ORDER BY captured_at)
QUALIFY new_mb IS NOT NULL
