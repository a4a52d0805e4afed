-- How query hashes fill hash tables of four sizes.
WITH sizes AS (
    SELECT unnest([64, 1024, 16384, 262144])::BIGINT AS bucket_count
), chains AS (
    SELECT bucket_count, count(*) AS length
    FROM sizes, query_store_stats
    GROUP BY bucket_count, (query_hash % bucket_count + bucket_count) % bucket_count
)
SELECT bucket_count, bucket_count - count(length) AS empty_buckets,
       100 * empty_buckets // bucket_count AS empty_pct,
       avg(length) AS avg_chain, max(length) AS max_chain,
       CASE WHEN empty_pct < 10 THEN 'too few buckets'
            WHEN empty_pct > 10 AND avg_chain > 10 THEN 'too many duplicates'
            ELSE 'ok' END AS verdict
FROM sizes
LEFT JOIN chains USING (bucket_count)
GROUP BY bucket_count
