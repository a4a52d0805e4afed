-- Exact statistics of every column of the order schema, from each cell as text with its type.
WITH cells AS (
    SELECT 'region' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM region) ON COLUMNS(*))
    UNION ALL SELECT 'nation', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM nation) ON COLUMNS(*))
    UNION ALL SELECT 'customer', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM customer) ON COLUMNS(*))
    UNION ALL SELECT 'supplier', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM supplier) ON COLUMNS(*))
    UNION ALL SELECT 'part', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM part) ON COLUMNS(*))
    UNION ALL SELECT 'orders', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM orders) ON COLUMNS(*))
    UNION ALL SELECT 'lineitem', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM lineitem) ON COLUMNS(*))
), typed AS (
    SELECT table_name, name AS column_name, value[2] AS cell,
           CASE WHEN value[1] IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN cell::DOUBLE END AS number,
           CASE WHEN value[1] = 'VARCHAR' THEN cell END AS text,
           CASE WHEN value[1] IN ('DATE', 'TIMESTAMP') THEN cell::TIMESTAMP END AS time
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN 'nan' ELSE cell END)
           AS distinct_count,
       1 / nullif(distinct_count, 0) AS density,
       min(number) AS min_number, max(number) AS max_number, min(text) AS min_text,
       max(text) AS max_text, min(time) AS min_time, max(time) AS max_time
FROM typed
GROUP BY table_name, column_name
