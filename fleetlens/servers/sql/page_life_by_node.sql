-- Page life expectancy of every memory node.
SELECT server_id, server_name, rtrim(object_name, ' ') AS object_name,
       rtrim(instance_name, ' ') AS instance_name, cntr_value AS page_life_seconds
FROM (SELECT server_id, server_name, unnest(counters, max_depth := 2) FROM server_inventory)
WHERE object_name ILIKE '%buffer node%'
  AND regexp_full_match(counter_name, '(?i)Page life expectancy *')
