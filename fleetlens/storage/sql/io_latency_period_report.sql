-- Each file's latency between consecutive polls. An earlier poll with a higher counter is not used.
WITH polls AS (
    SELECT DISTINCT *, (
        SELECT max(captured_at) FROM file_polls
        WHERE server_id = p.server_id AND captured_at < p.captured_at
    ) AS period_start
    FROM file_polls p
), changes AS (
    SELECT b.server_id, b.database_id, b.file_id, b.period_start, b.captured_at AS period_end,
           b.database_name, b.file_type, b.physical_name[:2] AS drive,
           b.num_of_reads - coalesce(a.num_of_reads, 0) AS read_count,
           b.num_of_writes - coalesce(a.num_of_writes, 0) AS write_count,
           b.io_stall_read_ms - coalesce(a.io_stall_read_ms, 0) AS read_ms,
           b.io_stall_write_ms - coalesce(a.io_stall_write_ms, 0) AS write_ms,
           b.num_of_bytes_read - coalesce(a.num_of_bytes_read, 0) AS read_bytes,
           b.num_of_bytes_written - coalesce(a.num_of_bytes_written, 0) AS write_bytes
    FROM polls b
    LEFT JOIN polls a
      ON a.server_id = b.server_id AND a.database_id = b.database_id AND a.file_id = b.file_id
     AND a.captured_at = b.period_start
     AND a.num_of_reads <= b.num_of_reads AND a.num_of_writes <= b.num_of_writes
     AND a.io_stall_read_ms <= b.io_stall_read_ms AND a.io_stall_write_ms <= b.io_stall_write_ms
     AND a.num_of_bytes_read <= b.num_of_bytes_read
     AND a.num_of_bytes_written <= b.num_of_bytes_written
    WHERE b.period_start IS NOT NULL
)
SELECT * EXCLUDE (read_ms, write_ms, read_bytes, write_bytes),
       if(read_count = 0, 0, read_ms // read_count) AS read_latency_ms,
       if(write_count = 0, 0, write_ms // write_count) AS write_latency_ms,
       if(read_count = 0, 0, read_bytes // read_count) AS bytes_per_read,
       if(write_count = 0, 0, write_bytes // write_count) AS bytes_per_write
FROM changes
