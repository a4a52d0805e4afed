-- Rows produced against rows expected, per plan operator.
SELECT server_id, captured_at, session_id, p.node_id, p.operator_name,
       sum(p.row_count)::BIGINT AS row_count,
       sum(p.estimate_row_count)::BIGINT AS estimate_row_count,
       100 * sum(p.row_count) / sum(if(p.estimate_row_count = 0, 1, p.estimate_row_count))
           AS percent_complete
FROM (SELECT *, unnest(node_profiles) AS p FROM (SELECT DISTINCT * FROM session_samples))
GROUP BY ALL
