-- Rows per table before and after the first region is deleted with all that depends on it.
WITH r AS (
    SELECT *, r_regionkey = min(r_regionkey) OVER () AS gone FROM region
), n AS (
    SELECT *, n_regionkey IN (SELECT r_regionkey FROM r WHERE r.gone) AS gone FROM nation
), c AS (
    SELECT *, c_nationkey IN (SELECT n_nationkey FROM n WHERE n.gone) AS gone FROM customer
), s AS (
    SELECT *, s_nationkey IN (SELECT n_nationkey FROM n WHERE n.gone) AS gone FROM supplier
), o AS (
    SELECT *, o_custkey IN (SELECT c_custkey FROM c WHERE c.gone) AS gone FROM orders
), l AS (
    SELECT l_orderkey IN (SELECT o_orderkey FROM o WHERE o.gone)
           OR l_suppkey IN (SELECT s_suppkey FROM s WHERE s.gone) AS gone
    FROM lineitem
), counts (table_name, rows_before, rows_deleted) AS (
    SELECT 'region', count(*), count(*) FILTER (gone) FROM r
    UNION ALL SELECT 'nation', count(*), count(*) FILTER (gone) FROM n
    UNION ALL SELECT 'customer', count(*), count(*) FILTER (gone) FROM c
    UNION ALL SELECT 'supplier', count(*), count(*) FILTER (gone) FROM s
    UNION ALL SELECT 'orders', count(*), count(*) FILTER (gone) FROM o
    UNION ALL SELECT 'lineitem', count(*), count(*) FILTER (gone) FROM l
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
