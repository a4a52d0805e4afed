-- Suggested indexes by expected improvement.
WITH suggestions AS (
    SELECT *, avg_total_user_cost * (avg_user_impact / 100) * (user_seeks + user_scans) AS gain
    FROM (SELECT *, unnest(missing_indexes, max_depth := 2) FROM catalog_objects)
)
SELECT server_id, database_id, object_id, index_handle, schema_name, object_name,
       row_number() OVER (
           PARTITION BY server_id ORDER BY gain DESC, database_id, object_id, index_handle
       ) AS index_rank,
       gain AS improvement,
       concat_ws(',', equality_columns, inequality_columns) AS key_columns, included_columns
FROM suggestions
WHERE gain > 0
