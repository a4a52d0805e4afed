-- The records of the last five days, without the payloads of dumps that are over a day old.
WITH remaining AS (
    SELECT DISTINCT *,
           target_name = 'ring_buffer' AND payload IS NOT NULL
               AND collected_at < TIMESTAMP '2024-03-09 12:00' AS cleared
    FROM event_records
    WHERE collected_at >= TIMESTAMP '2024-03-05 12:00'
)
SELECT record_id, server_id, collected_at, target_name, record_name, ms_ticks, cleared,
       CASE WHEN NOT cleared THEN strlen(payload) END AS byte_count,
       CASE WHEN NOT cleared THEN sha256(payload) END AS sha256
FROM remaining
