-- The busy files of each server's latest poll, by mean read stall.
WITH busy AS (
    SELECT DISTINCT server_id, database_id, file_id, physical_name,
           io_stall_read_ms + io_stall_write_ms AS io_stall_ms,
           num_of_reads + num_of_writes AS total_io,
           round(io_stall_read_ms::HUGEINT * 100 // (num_of_reads + 1) * 0.01, 1) AS per_read,
           round(io_stall_write_ms::HUGEINT * 100 // (num_of_writes + 1) * 0.01, 1) AS per_write,
           round(size_pages * 0.0078125, 2) AS size_mb
    FROM file_polls
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id)
        AND num_of_reads > 10000 AND num_of_writes > 1000
)
SELECT server_id, database_id, file_id, physical_name,
       row_number() OVER (PARTITION BY server_id ORDER BY per_read DESC, database_id, file_id)
           AS stall_rank,
       per_read AS avg_read_stall_ms, per_write AS avg_write_stall_ms,
       round(io_stall_ms::HUGEINT * 100 // (total_io + 1) * 0.01, 1) AS avg_io_stall_ms,
       size_mb, io_stall_ms, total_io
FROM busy
