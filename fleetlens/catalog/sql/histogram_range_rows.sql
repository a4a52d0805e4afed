-- The rows that histograms on OrderDate expect from 1 January to 6 June 2023.
WITH steps AS (
    SELECT *, unnest(s.histogram_steps, max_depth := 2)
    FROM (SELECT *, unnest(stat_defs) AS s FROM catalog_objects)
    WHERE s.column_id IN [c.column_id FOR c IN column_defs IF lower(c.column_name) = 'orderdate']
)
SELECT server_id, database_id, object_id, s.stats_id, s.stats_name, s.row_count, s.last_updated,
       len(s.histogram_steps) AS step_count, count(*) AS matching_steps,
       sum(range_rows + equal_rows) AS estimated_rows
FROM steps
WHERE try_cast(range_high_key AS DATE)::VARCHAR = range_high_key
  AND range_high_key BETWEEN '2023-01-01' AND '2023-06-06'
GROUP BY ALL
