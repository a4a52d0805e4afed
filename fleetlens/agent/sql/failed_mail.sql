-- The last day's failed mail with its log lines.
SELECT s.server_id, m.mailitem_id, line_id, m.subject, m.recipients, m.last_mod_date,
       message AS description
FROM (SELECT server_id, unnest(mail_items) AS m FROM server_inventory) s
LEFT JOIN (SELECT DISTINCT * FROM monitor_log WHERE origin = 'mail') l
  ON l.server_id = s.server_id AND l.ref_no = m.mailitem_id
WHERE m.sent_status = 'failed' AND m.last_mod_date > '2024-03-09 12:00'
