-- Lifetime latency and throughput of the files in each server's latest poll.
WITH latest AS (
    SELECT DISTINCT *,
           nullif(num_of_reads, 0) AS r, nullif(num_of_writes, 0) AS w,
           nullif(num_of_reads + num_of_writes, 0) AS rw, nullif(sample_ms // 1000, 0) AS uptime
    FROM file_polls
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY server_id)
)
SELECT server_id, database_id, file_id, database_name, physical_name[:2] AS drive,
       coalesce(io_stall_read_ms // r, 0) AS read_latency_ms,
       coalesce(io_stall_write_ms // w, 0) AS write_latency_ms,
       coalesce((io_stall_read_ms + io_stall_write_ms) // rw, 0) AS latency_ms,
       coalesce(num_of_bytes_read // r, 0) AS bytes_per_read,
       coalesce(num_of_bytes_written // w, 0) AS bytes_per_write,
       coalesce((num_of_bytes_read + num_of_bytes_written) // rw, 0) AS bytes_per_transfer,
       coalesce(num_of_bytes_read / 1024 / uptime, 0) AS read_kb_per_s,
       coalesce(num_of_bytes_written / 1024 / uptime, 0) AS write_kb_per_s
FROM latest
