-- Top statements by CPU on the servers that had a reading above 60%. A filler after each two-unit
-- character makes positions UTF-16 units.
WITH alerted AS (
    SELECT server_id
    FROM monitor_log
    WHERE origin = 'finding' AND topic = 'CPU Utilization'
      AND regexp_matches(message, '^ *[+-]?\d+(\.\d+)? *%')
      AND try_cast(split_part(message, '%', 1) AS DOUBLE) > 60
), shares AS (
    SELECT *,
           round(
               COLUMNS('^total_(.*)')::HUGEINT * 10000000
                   // greatest(sum(COLUMNS('^total_(.*)')) OVER (PARTITION BY server_id), 1)
                   * 0.00001,
               4
           ) AS "\1_pct"
    FROM (SELECT *, unnest(query_stats, max_depth := 2) FROM cached_plans)
    WHERE server_id IN (FROM alerted)
)
SELECT server_id,
       row_number() OVER (
           PARTITION BY server_id ORDER BY total_worker_time DESC, plan_handle, start_offset
       ) AS cpu_rank,
       plan_handle, start_offset, database_id,
       replace(
           regexp_replace(sql_text, '[^\x00-\x{FFFF}]', '\0' || chr(1), 'g')
               [start_offset // 2 + 1 : if(end_offset = -1, -1, end_offset // 2 + 1)],
           chr(1), ''
       ) AS statement_text,
       total_worker_time, execution_count, plan_version, COLUMNS('_pct$')
FROM shares
QUALIFY cpu_rank <= 20
