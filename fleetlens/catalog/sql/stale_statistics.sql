-- Age and changes of every statistic on an application object.
SELECT server_id, database_id, object_id, s.stats_id, object_name, s.stats_name,
       [c.column_name FOR c IN column_defs IF c.column_id = s.column_id][1] AS column_name,
       coalesce(
           [i.index_name FOR i IN index_defs IF i.index_id = s.stats_id][1],
           'System Or User Statistic'
       ) AS index_name,
       DATE '2024-03-10' - s.last_updated::DATE AS days_since_update,
       s.row_count, s.modification_counter,
       if(
           s.modification_counter = 0, 0,
           round(s.modification_counter::HUGEINT * 10000 // nullif(s.row_count, 0) * 0.01, 1)
       ) AS modified_pct,
       if(s.row_count < 500, 500, 500 + s.row_count // 5) AS update_threshold,
       s.modification_counter >= update_threshold AS is_stale
FROM (SELECT *, unnest(stat_defs) AS s FROM catalog_objects)
WHERE NOT is_ms_shipped
