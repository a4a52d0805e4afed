-- The least-squares line through each data file's used space, read 30 days ahead.
SELECT server_id, database_id, file_id, count(*) AS polls,
       regr_slope(used_pages / 128, days_ahead) AS mb_per_day,
       regr_intercept(used_pages / 128, days_ahead) + 30 * mb_per_day AS forecast_mb
FROM (
    SELECT DISTINCT *, epoch(captured_at - TIMESTAMP '2024-03-10 12:00') / 86400 AS days_ahead
    FROM file_polls
)
WHERE file_type = 'ROWS' AND used_pages IS NOT NULL
GROUP BY server_id, database_id, file_id
HAVING polls >= 2
